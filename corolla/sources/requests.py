"""JSON request bodies: scoring requests (four measurements) and training requests (penalty C).

Bodies are parsed on the JVM with ``from_json``, reading every field as text
so that a number and a numeric string both survive, then converted with
``try_cast``.  A body counts as a JSON object only when Spark's strict JSON
reader sees an object (no single quotes, no bare NaN or Infinity).  A repeated
key's last value counts, and key case matters.

Only ``field_texts`` (the fields exactly as written, for auditing) runs a
small Python helper, because Spark normalises number text (``5.10`` -> ``5.1``).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corolla.functions.numbers import is_finite, trimmed_number

# Request keys in feature order, with the measurement column each one fills.
REQUEST_FIELDS = (
    ("sepalLength", "sepal_length"),
    ("sepalWidth", "sepal_width"),
    ("petalLength", "petal_length"),
    ("petalWidth", "petal_width"),
)

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}


def _parsed(body: Column, fields: list[str]) -> Column:
    """The fields of a body that is one JSON object and nothing else; null for any other body.

    Spark's reader stops after the first JSON value.  So the body is read as a
    member of an object with another member after it, which is only found if
    nothing follows the body's own value, and it must be one element of an array.
    """
    schema = "body struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">, rest boolean, _corrupt string"
    outer = F.from_json(F.concat(F.lit('{"body": '), body, F.lit(', "rest": true}')), schema, _STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(outer.getField("_corrupt").isNull() & outer.getField("rest") & alone, outer.getField("body"))


def is_json_object(body: Column, parsed: Column | None = None) -> Column:
    """True when ``body`` is one well-formed JSON object and nothing else.

    An array, a scalar, cut-off or empty text, text after the object, single
    quotes and a bare NaN are not.  ``parsed`` is the body's parsed struct when
    the caller has one, so the body is read once.
    """
    if parsed is None:
        parsed = _parsed(body, ["_"])
    return parsed.isNotNull()


def request_reason_and_features(body: Column) -> tuple[Column, Column]:
    """(reason, features) of a scoring request body as plain columns (see :func:`with_request_check`)."""
    keys = [k for k, _ in REQUEST_FIELDS]
    parsed = _parsed(body, keys)
    values = [trimmed_number(parsed.getField(k)) for k in keys]
    missing = [parsed.getField(k).isNull() for k in keys]
    return _reason_and_features(is_json_object(body, parsed), missing, values)


def _reason_and_features(is_object: Column, missing: list[Column], values: list[Column]) -> tuple[Column, Column]:
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    all_good = is_finite(values[0])
    for v in values[1:]:
        all_good = all_good & is_finite(v)
    reason = (
        F.when(~is_object, F.lit("bad_json"))
        .when(any_missing, F.lit("missing_field"))
        .when(~all_good, F.lit("bad_value"))
    )
    return reason, F.when(reason.isNull(), F.array(*values))


def with_request_check(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` and ``features`` for the scoring request in ``body``.

    reason is 'bad_json', 'missing_field' or 'bad_value' (the first that
    applies) or null; features is the array<double> of the four values when
    reason is null.  The body is parsed once and each field matched once:
    the steps are separate projections, which the optimizer keeps apart
    rather than repeating the parse inside every branch.
    """
    keys = [k for k, _ in REQUEST_FIELDS]
    cols = df.columns
    step = df.select(*cols, _parsed(F.col(body), keys).alias("_parsed"))
    step = step.select(
        *cols,
        step["_parsed"].isNotNull().alias("_object"),
        *[step["_parsed"].getField(k).alias(f"_t{i}") for i, k in enumerate(keys)],
    )
    step = step.select(
        *cols, "_object",
        *[F.col(f"_t{i}").isNull().alias(f"_m{i}") for i in range(len(keys))],
        *[trimmed_number(F.col(f"_t{i}")).alias(f"_v{i}") for i in range(len(keys))],
    )
    reason, features = _reason_and_features(
        F.col("_object"),
        [F.col(f"_m{i}") for i in range(len(keys))],
        [F.col(f"_v{i}") for i in range(len(keys))],
    )
    step = step.select(*cols, *[F.col(f"_v{i}") for i in range(len(keys))], reason.alias("reason"))
    return step.select(
        *cols, "reason",
        F.when(F.col("reason").isNull(), F.array(*[F.col(f"_v{i}") for i in range(len(keys))])).alias("features"),
    )


def train_request_check(body: Column, default_c: float = 1.0) -> tuple[Column, Column]:
    """(c, reason) of a training request body.

    reason: 'bad_json', 'bad_value' (C present but null, boolean, array,
    object, non-numeric text or not finite) or 'not_positive'.  Without key
    'C' (exact case) the penalty is ``default_c``.
    """
    parsed = _parsed(body, ["C"])
    text = parsed.getField("C")
    present = F.array_contains(F.json_object_keys(body), F.lit("C"))
    value = F.when(present, trimmed_number(text)).otherwise(F.lit(float(default_c)))
    reason = (
        F.when(~is_json_object(body, parsed), F.lit("bad_json"))
        .when(present & ~is_finite(trimmed_number(text)), F.lit("bad_value"))
        .when(value <= 0, F.lit("not_positive"))
    )
    return F.when(reason.isNull(), value), reason


def earliest_rows(df: DataFrame, key: str, time_col: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` taken from its earliest ``time_col`` (map-side partial aggregate)."""
    picked = df.groupBy(key).agg(F.min(F.struct(time_col, *cols)).alias("_e"))
    return picked.select(key, *[F.col(f"_e.{c}").alias(c) for c in [time_col, *cols]])


class _NumberText(str):
    """A JSON number kept exactly as written."""


def _reject_constant(name):
    raise ValueError(name)


def _plain(v):
    if isinstance(v, _NumberText):
        return json.loads(str(v))
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def _safe_text(s: str) -> str:
    return s.encode("utf-8", "replace").decode("utf-8") if s is not None else None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _NumberText):
        return str(v)
    if isinstance(v, str):
        return _safe_text(v)
    return _safe_text(json.dumps(_plain(v), ensure_ascii=False))


def _texts_of(body: str):
    try:
        obj = json.loads(body, parse_int=_NumberText, parse_float=_NumberText, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return (None,) * len(REQUEST_FIELDS)
    if not isinstance(obj, dict):
        return (None,) * len(REQUEST_FIELDS)
    return tuple(_as_text(obj.get(k)) for k, _ in REQUEST_FIELDS)


@F.pandas_udf(T.StructType([T.StructField(c, T.StringType()) for _, c in REQUEST_FIELDS]))
def field_texts(bodies: pd.Series) -> pd.DataFrame:
    """The four request fields as text exactly as written (numbers keep their spelling)."""
    rows = [_texts_of(b) if b is not None else (None,) * len(REQUEST_FIELDS) for b in bodies]
    return pd.DataFrame(rows, columns=[c for _, c in REQUEST_FIELDS])
