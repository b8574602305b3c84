"""Alarms about clients that keep sending invalid requests.

The stream appends what each arrival tells about its client to that client's history: when
it came and whether it was valid, a few bytes a request.  The file sink commits with
the stream's progress, so a restart neither loses nor repeats an arrival.  Episodes are read
from the histories in the order the requests were received, so late files, other
batches or retries that come first cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corolla.operators.running import with_running
from corolla.session import work_dir
from corolla.sources.requests import earliest_rows, with_request_check
from corolla.sources.tables import table_path
from corolla.streaming.jobs import request_stream

#: An episode opens when this many of a client's latest requests are invalid, and closes when none is.
LATEST, ALARMING = 5, 3
#: A client's consecutive requests that one task looks at together.
STRETCH = 100_000
HISTORY = "request_id bigint, received_at timestamp_ntz, client_id string, invalid boolean"


def with_latest(requests: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Numbered ``requests`` with how many of the client's latest are invalid, and whether those before it were all valid.

    A client's requests are looked at in stretches; each begins with the last few of the one before.
    """
    own = F.floor(F.col("number") / stretch)
    following = F.floor((F.col("number") + LATEST) / stretch)
    rows = requests.withColumn("own", own).withColumn("part", F.explode(F.array_distinct(F.array(own, following))))
    order, invalid = Window.partitionBy("client_id", "part").orderBy("number"), F.col("invalid").cast("int")
    before = order.rowsBetween(-LATEST, -1)
    return rows.withColumns({
        "n_bad": F.sum(invalid).over(order.rowsBetween(1 - LATEST, 0)),
        "after_calm": (F.count("*").over(before) == LATEST) & (F.sum(invalid).over(before) == 0),
    }).where("part = own").drop("part", "own")


def invalid_episodes(requests: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Each episode in which a client keeps sending invalid requests, from one row (``HISTORY``) per request.

    Requests without a client are left out.  However many requests a client sends, they are
    shared among tasks.
    """
    rows = requests.where("client_id is not null").withColumn("at", F.struct("received_at", "request_id"))
    rows = with_running(rows, "at", F.lit(1), "number", groups=("client_id",))
    rows = with_running(rows, "number", F.col("invalid").cast("int"), "n_invalid", groups=("client_id",))
    rows = with_latest(rows, stretch)
    # a span ends with the first request whose latest are all valid, so it holds one episode at most
    rows = with_running(rows, "number", F.when(F.col("after_calm"), F.col("number")), "span", "max", groups=("client_id",))
    calm = (F.col("n_bad") == 0) & (F.col("number") >= LATEST)
    spans = rows.groupBy("client_id", "span").agg(
        F.min(F.when(F.col("n_bad") >= ALARMING, F.struct("at", "n_invalid"))).alias("opening"),
        F.max(F.when(calm, F.col("received_at"))).alias("closed_at"), F.max("n_invalid").alias("n_invalid"))
    return spans.where("opening is not null").select(
        F.col("opening.at.request_id").alias("opened_by"), "client_id", F.col("opening.at.received_at").alias("opened_at"),
        "closed_at", (F.col("n_invalid") - F.col("opening.n_invalid") + 1).alias("n_invalid"))


def stream_client_alarms(
    spark: SparkSession, base_dir: str, source: str | None = None, out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the request stream per client and report every episode of invalid requests once.

    ``out_dir`` holds the clients' ``history/`` and the ``checkpoint/``; running again with the
    same ``out_dir`` goes on from there.
    """
    out = out_dir or work_dir(spark, "client-alarms")
    stream = request_stream(spark, source or table_path(base_dir, "predict_requests"), max_files_per_trigger)
    arrivals = with_request_check(stream.select("request_id", "received_at", "client_id", "body")).select(
        "request_id", "received_at", "client_id", F.col("reason").isNotNull().alias("invalid"))
    query = arrivals.writeStream.format("parquet").option("path", f"{out}/history").option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    history = spark.read.schema(HISTORY).parquet(f"{out}/history")
    return invalid_episodes(earliest_rows(history, "request_id", "received_at", ["client_id", "invalid"]))
