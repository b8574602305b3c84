"""Predict endpoint jobs over tables of scoring requests: parsing, rejects, scoring, exports and reports.

A request is taken once per request_id, from its earliest received row.  A
valid request is scored by its nearest valid training specimen under the
stored model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.functions.numbers import percent_of_counts
from corolla.operators.classify import class_result
from corolla.operators.knn import nearest_neighbours
from corolla.plans.inputs import Inputs
from corolla.plans.training import load_knn_model, save_knn_model
from corolla.session import work_dir
from corolla.sources.requests import earliest_rows, field_texts, is_json_object, with_request_check

REQUEST_COLUMNS = ["client_id", "sent_at", "body"]


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id from its earliest received row."""
    return earliest_rows(requests, "request_id", "received_at", REQUEST_COLUMNS)


def checked_requests(requests: DataFrame) -> DataFrame:
    """First rows of the requests with their reject reason, or their features when valid.

    Bodies are parsed before rows meet by id, so that only those of rejected
    requests travel along, as ``rejected_body``.
    """
    checked = with_request_check(requests).withColumn("rejected_body", F.when(F.col("reason").isNotNull(), F.col("body")))
    return earliest_rows(
        checked, "request_id", "received_at", ["client_id", "sent_at", "reason", "features", "rejected_body"])


def json_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's four measurement fields as text exactly as written, and whether the body is an object."""
    requests = Inputs(spark, base_dir).table("predict_requests")
    first = first_requests(requests).select("request_id", "body")
    texts = field_texts(F.col("body"))
    ok = is_json_object(F.col("body"))
    return first.select("request_id", ok.alias("json_ok"), texts.alias("t")).select(
        "request_id", "json_ok",
        *[F.when(F.col("json_ok"), F.col(f"t.{c}")).alias(c) for c in ("sepal_length", "sepal_width", "petal_length", "petal_width")],
    )


def request_cast(spark: SparkSession, base_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Each request's measurement vector, or null and the reason it is rejected; rejects go to a reject table."""
    checked = checked_requests(Inputs(spark, base_dir).table("predict_requests")).checkpoint(eager=True)
    write_rejects(checked, reject_dir or work_dir(spark, "request-rejects"))
    return checked.select("request_id", "features", "reason")


def write_rejects(checked: DataFrame, target: str) -> None:
    """Write rejected requests (id, client, reason, body) to ``target``, replacing it."""
    checked.where(F.col("reason").isNotNull()).select(
        "request_id", "client_id", "received_at", "reason", F.col("rejected_body").alias("body")
    ).write.mode("overwrite").parquet(target)


def request_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request_id: the earliest row's fields, first and last arrival and the delivery count."""
    requests = Inputs(spark, base_dir).table("predict_requests")
    agg = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", *REQUEST_COLUMNS)).alias("e"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )
    return agg.select(
        "request_id", "e.client_id", "e.sent_at", "e.body",
        F.col("e.received_at").alias("first_received_at"), "last_received_at", "deliveries",
    )


def tag_records(spark: SparkSession, base_dir: str, tag_field: str = "tag", tag_value: str = "test") -> DataFrame:
    """Every request row unchanged, with a column ``tag_field`` holding ``tag_value``."""
    return Inputs(spark, base_dir).table("predict_requests").withColumn(tag_field, F.lit(tag_value))


def score_requests(inputs: Inputs, checked: DataFrame, model_rows: DataFrame) -> DataFrame:
    """checked requests + predicted class index (null when rejected) from the 1-NN model rows."""
    checked = checked.checkpoint(eager=True)
    valid = checked.where(F.col("reason").isNull()).select(F.col("request_id").alias("query_id"), "features")
    neighbours = nearest_neighbours(model_rows, valid, 1)
    pred = neighbours.select(F.col("qid").alias("request_id"), F.col("label").alias("predicted"))
    return checked.join(pred, "request_id", "left")


def stored_model(inputs: Inputs, model_dir: str | None = None) -> DataFrame:
    """The 1-NN model rows: loaded from ``model_dir`` when given, else fitted, stored and loaded back."""
    spark = inputs.spark
    if model_dir is None:
        model_dir = work_dir(spark, "knn-model")
        save_knn_model(spark, model_dir, inputs.training(keep=()), inputs.vocab)
    rows, _ = load_knn_model(spark, model_dir, inputs.vocab)
    return rows


def predict_batch_job(spark: SparkSession, base_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every request with the stored model: every class's percentage under its display name."""
    inputs = Inputs(spark, base_dir)
    out = out_dir or work_dir(spark, "predict-batch")
    checked = checked_requests(inputs.table("predict_requests"))
    scored = score_requests(inputs, checked, stored_model(inputs, model_dir)).checkpoint(eager=True)
    write_rejects(scored, f"{out}/rejects")
    result = scored.select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNull(), class_result(inputs.vocab, F.col("predicted"))).alias("result"),
    )
    result.write.mode("overwrite").json(f"{out}/results")
    return result


def json_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The predict endpoint's JSON reply text for every accepted request, also written as JSON lines."""
    inputs = Inputs(spark, base_dir)
    checked = checked_requests(inputs.table("predict_requests"))
    scored = score_requests(inputs, checked, stored_model(inputs))
    out = scored.where(F.col("reason").isNull()).select(
        "request_id", F.to_json(class_result(inputs.vocab, F.col("predicted"))).alias("json")
    )
    target = out_dir or work_dir(spark, "json-results")
    out.write.mode("overwrite").json(target)
    return spark.read.schema("request_id bigint, json string").json(target)


def daily_tag_export(
    spark: SparkSession,
    base_dir: str,
    run_date: str | None = None,
    tag_field: str = "tag",
    tag_value: str = "test",
    dest: str | None = None,
) -> DataFrame:
    """Score one day's requests, tag them, and overwrite that day's partition of ``dest``.

    Without ``run_date`` every day present is exported, each into its own
    partition; a rerun for the same day replaces only that day.  A request
    counts once per day, so one retried past midnight is in both days.
    """
    run_date = str(date.fromisoformat(str(run_date))) if run_date is not None else None
    inputs = Inputs(spark, base_dir)
    requests = inputs.table("predict_requests")
    if run_date is not None:
        day = F.lit(run_date).cast("date")
        # A range on the raw timestamp reaches the Parquet scan as a pushed filter.
        requests = requests.where(
            (F.col("received_at") >= day.cast("timestamp_ntz"))
            & (F.col("received_at") < F.date_add(day, 1).cast("timestamp_ntz"))
        )
    checked = with_request_check(requests.select("request_id", "received_at", "body"))
    first = checked.groupBy("request_id", F.to_date("received_at").alias("run_date")).agg(
        F.min(F.struct("received_at", "reason", "features")).alias("e"))
    checked = first.select(
        "request_id", "run_date", F.unix_date("run_date").alias("day_no"), "e.reason", "e.features").checkpoint(eager=True)
    valid = checked.where(F.col("reason").isNull()).select(
        F.col("request_id").alias("query_id"), "day_no", "features"
    )
    neighbours = nearest_neighbours(stored_model(inputs), valid, 1, query_id2="day_no")
    pred = neighbours.select(F.col("qid").alias("request_id"), F.col("qid2").alias("day_no"), "label")
    scored = checked.join(pred, ["request_id", "day_no"], "left")
    out = scored.select(
        "request_id", "run_date",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNull(), inputs.vocab.display(F.col("label"))).alias("predicted"),
        F.lit(tag_value).alias(tag_field),
    )
    target = dest or work_dir(spark, "daily-export")
    if run_date is not None:
        # The day's own folder is replaced even when no request is left for it.
        out.drop("run_date").write.mode("overwrite").parquet(f"{target}/run_date={run_date}")
    else:
        # Each task writes its own files per day (no shuffle onto one task per day); dynamic
        # overwrite replaces only the days present in this run.
        (
            out.sortWithinPartitions("run_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date").parquet(target)
        )
    schema = f"request_id bigint, status string, predicted string, `{tag_field}` string, run_date date"
    written = spark.read.schema(schema).parquet(target)
    if run_date is not None:
        written = written.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return written.select("request_id", "run_date", "status", "predicted", tag_field)


def request_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and day, the spread of seconds between a request's sent_at and its first arrival.

    Finds senders that deliver late or whose clock runs ahead (negative delays).
    """
    requests = Inputs(spark, base_dir).table("predict_requests")
    first = requests.groupBy("request_id").agg(F.min(F.struct("received_at", "client_id", "sent_at")).alias("e")).select("e.*")
    delay = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) / 1e6
    return first.select("client_id", F.to_date("received_at").alias("day"), delay.alias("delay")).groupBy(
        "client_id", "day"
    ).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("delay").isNull()).alias("n_unstamped"),
        F.count_if(F.col("delay") < 0).alias("n_ahead"),
        F.min("delay").alias("min_delay"),
        F.median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"),
    )


def request_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected distinct requests per client and reason."""
    checked = checked_requests(Inputs(spark, base_dir).table("predict_requests"))
    return checked.where(F.col("reason").isNotNull()).groupBy("client_id", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )


def client_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: delivered rows, distinct requests, rejected requests and share of all requests."""
    requests = Inputs(spark, base_dir).table("predict_requests")
    checked = with_request_check(requests.select("request_id", "received_at", "client_id", "body"))
    per_request = checked.groupBy("request_id").agg(
        F.min(F.struct("received_at", "client_id", F.col("reason").isNotNull().alias("rejected"))).alias("e"),
        F.count(F.lit(1)).alias("rows"),
    ).select("request_id", "e.client_id", "e.rejected", "rows")
    per_client = per_request.groupBy("client_id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("rejected").alias("n_rejected"),
    )
    total = requests.select("request_id").distinct().count()
    return per_client.select(
        "client_id", "n_rows", "n_requests", "n_rejected",
        percent_of_counts(F.col("n_requests"), F.lit(total)).alias("share"),
    )


def daily_prediction_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, distinct requests by predicted class name (null for rejected requests)."""
    inputs = Inputs(spark, base_dir)
    checked = checked_requests(inputs.table("predict_requests"))
    scored = score_requests(inputs, checked, stored_model(inputs))
    return scored.groupBy(
        F.to_date("received_at").alias("day"), inputs.vocab.display(F.col("predicted")).alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))
