"""Decode the message log into typed readings, flagging bad records instead of failing.

A record is *bad* when its value is null, is not a JSON object, or a present
field has the wrong JSON type. Missing fields and JSON nulls alone are not bad.
Wrong-typed fields read as null; then null measures and integer fields become
0, as the scoring models need complete feature vectors. Parsing goes through
Spark's VARIANT type, so JSON numbers keep their literal kind (integer or
decimal) and a quoted number is told apart from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import epoch_ms_to_ts
from sensorlake.schemas import INT_FIELDS, MEASURES, READING_COLUMNS, READING_FIELDS

RECORD_KEY = ["topic", "partition", "offset"]

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_END = "end of record"
_SPARK_TYPE = {"string": "string", "number": "double", "integer": "bigint"}

# JSON texts that read the same by any parser: no escapes, no letters beyond ASCII, no negative zero and
# no numbers so long that their last digits or their type could differ.
_PLAIN_VALUE = {"string": r'"[ !#-\[\]-~]*+"', "integer": r"-?(?:0|[1-9]\d{0,17})",
                "number": r"(?!-0(?:\.0+)?[,}])-?(?:0|[1-9]\d{0,8})(?:\.\d{1,6})?"}


def _plain_object() -> str:
    """Pattern of an object that has nothing but reading fields, each of the right type."""
    field = "|".join(f'"{name}":{_PLAIN_VALUE[kind]}' for name, kind in READING_FIELDS)
    return rf"\A\{{(?:{field})(?:,(?:{field})){{0,{len(READING_FIELDS) - 1}}}\}}\z"


def decode_envelope(log: DataFrame) -> DataFrame:
    """Raw records as text: UTF-8 key and value, no other change."""
    return log.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"))


def dedupe_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): drop whole copies from a replayed export.

    Rows equal in (topic, partition, offset) are whole copies, so a hash
    ``distinct`` removes them without sorting; its map-side partial aggregation
    collapses the copies inside each task before the shuffle, so even a record
    repeated a vast number of times sends one row per task. Producer retries
    (same value, new offset) are distinct records and stay.
    """
    if log.isStreaming:
        return log.dropDuplicates(RECORD_KEY)
    return log.distinct()


def count_copies(log: DataFrame) -> DataFrame:
    """Distinct records with ``copies``, the number of input rows each had (copies are
    equal in every column, so grouping by all of them is a plain hash aggregate)."""
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def _kind_ok(kind: Column, expected: str) -> Column:
    if expected == "string":
        return kind == "STRING"
    if expected == "integer":
        return kind.isin(_INTEGER_KINDS)
    return kind.isin(_INTEGER_KINDS + ["FLOAT", "DOUBLE"]) | kind.startswith("DECIMAL")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse envelope rows into readings plus diagnostics.

    Adds the reading columns of ``READING_COLUMNS`` and ``broker_ts``,
    ``raw`` (value as text), ``reason`` ('null_value', 'not_json',
    'wrong_type' or null) and ``wrong_fields`` (sorted names of wrong-typed
    fields). Works on streams too.
    """
    raw = F.col("value").cast("string")
    df = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        raw.alias("raw"))
    # The JSON text is parsed, and its fields typed, once per record. Producing
    # them through one-element generators keeps the optimizer from copying the
    # parse into every later filter on a parsed field (filters are not pushed
    # below a generator).
    #
    # The parser stops after the first value, so the text is parsed as the first
    # item of an array that must have just one more, the mark at its end.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last wins
    framed = F.concat(F.lit("["), "raw", F.lit(f',"{_END}"]'))
    # Most records are plain objects. Their fields are read with fixed types, which takes a
    # fraction of the time; the variant, which tells why a record is bad, is for the rest.
    df = df.select("*", F.coalesce(F.col("raw").rlike(_plain_object()), F.lit(False)).alias("_plain"))
    fixed = ", ".join(f"{name} {_SPARK_TYPE[kind]}" for name, kind in READING_FIELDS)
    # A generator's size is estimated as that of its input, so the input has the parsed
    # column already. Otherwise later joins would take the readings for a small table
    # and send them whole through the driver.
    df = df.select("*", F.try_parse_json(F.when(~F.col("_plain"), framed)).alias("_json"))
    df = df.select("topic", "partition", "offset", "broker_ts", "raw", "_plain",
                   F.explode(F.array("_json")).alias("_parsed"))
    is_object = (F.coalesce(F.try_variant_get("_parsed", "$[1]", "string") == _END, F.lit(False))
                 & F.try_variant_get("_parsed", "$[2]", "variant").isNull() & F.col("raw").rlike(r"^\s*\{"))
    doc = F.when(is_object, F.col("_parsed"))
    names = [name for name, _ in READING_FIELDS]
    # Small staged projections (extract, then kind, then typed value) keep the code
    # generated for each step short.
    df = df.select("topic", "partition", "offset", "broker_ts", "raw",
                   F.from_json(F.when(F.col("_plain"), F.col("raw")), fixed).alias("_read"),
                   (F.col("_plain") | is_object).alias("_obj"),
                   *[F.variant_get(doc, f"$[0].{n}", "variant").alias(f"_i_{n}") for n in names])
    df = df.select("*", *[F.schema_of_variant(f"_i_{n}").alias(f"_k_{n}") for n in names])

    values, wrong = {}, {}
    for name, kind in READING_FIELDS:
        item, item_kind = F.col(f"_i_{name}"), F.col(f"_k_{name}")
        ok = _kind_ok(item_kind, kind)
        if kind == "number":  # a literal such as 1e400 has no finite value
            ok = ok & (F.abs(F.try_variant_get(item, "$", "double")) < float("inf"))
        values[name] = F.coalesce(f"_read.{name}", F.when(ok, F.try_variant_get(item, "$", _SPARK_TYPE[kind])))
        wrong[name] = F.when(item.isNotNull() & (item_kind != "VOID") & ~ok, F.lit(name))
    # In name order, so the list comes out sorted. Plain records have none. Spark splits up the code
    # of a step with array_compact; with all steps in one method, that would be too long to compile.
    wrong_fields = F.when(F.col("_read").isNotNull(), F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*[wrong[n] for n in sorted(wrong)])))
    fields = F.struct("_obj", *[v.alias(f"_v_{k}") for k, v in values.items()],
                      wrong_fields.alias("wrong_fields"))
    df = (df.select("topic", "partition", "offset", "broker_ts", "raw", fields.alias("_fields"))
          .select("topic", "partition", "offset", "broker_ts", "raw",
                  F.inline(F.array("_fields"))))

    reason = (F.when(F.col("raw").isNull(), F.lit("null_value"))
              .when(~F.col("_obj"), F.lit("not_json"))
              .when(F.size("wrong_fields") > 0, F.lit("wrong_type")))
    cols = {
        "sensor_id": F.col("_v_sensor_id"),
        "ts": epoch_ms_to_ts(F.col("_v_timestamp")),
        "location": F.col("_v_location"),
    }
    for m in MEASURES:
        cols[m] = F.coalesce(F.col(f"_v_{m}"), F.lit(0.0))
    for i in INT_FIELDS:
        cols[i] = F.coalesce(F.col(f"_v_{i}").try_cast("int"), F.lit(0))
    cols["row_id"] = F.concat_ws("_", F.col("_v_sensor_id"), F.col("partition"), F.col("offset"))
    cols["reason"] = reason
    cols["bad"] = reason.isNotNull()
    out = df.select("topic", "partition", "offset", "broker_ts", "raw", "wrong_fields",
                    *[c.alias(k) for k, c in cols.items()])
    return out.select(*READING_COLUMNS, "topic", "broker_ts", "raw", "reason",
                      F.when(F.col("reason") == "wrong_type", F.col("wrong_fields"))
                      .otherwise(F.array().cast("array<string>")).alias("wrong_fields"))


def message_rejects(parsed: DataFrame, *more: str) -> DataFrame:
    """Quarantine rows: bad records with raw text, reason and the wrong fields, then ``more`` columns."""
    return (parsed.where(F.col("bad"))
            .select("partition", "offset", "broker_ts", "raw", "reason", "wrong_fields", *more))


def good_readings(parsed: DataFrame) -> DataFrame:
    """Readings usable for features and time series: not bad, with sensor and time."""
    return parsed.where(~F.col("bad") & F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
