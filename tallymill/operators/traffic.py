"""Parsing and aggregation of antenna messages, shared by the streaming and batch jobs.

A message is counted once per user row with a matching id. The user table has no uniqueness constraint, so it is
pre-aggregated to counts per id. Weighting by those counts gives the same totals without join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallymill.functions.dates import SECONDS_PER_HOUR, from_epoch_seconds, period_start
from tallymill.operators.joins import KeySampler, lookup_join
from tallymill.sources.archive import MESSAGE_FIELDS
from tallymill.sources.scratch import durable

PAYLOAD_SCHEMA = (
    "timestamp bigint, id string, antenna_id string, bytes bigint, app string"
)
# Window lengths are in seconds.
WINDOW_SECONDS = 90
ALLOWED_LATENESS = "15 seconds"

# Maps each grouping column to the ``type`` label of its published totals.
TOTAL_TYPES = {
    "id": "TotalById",
    "antenna_id": "TotalByAntenna_id",
    "app": "TotalByApp",
    "email": "TotalByEmail",
}

# Spark's JSON parser ignores trailing content after an object. To detect it, the payload is parsed as the first element
# of an array and is valid only if this sentinel is the second and last element.
_END_SENTINEL = "end of payload"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def decode_messages(records_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` into the five message fields. Missing or mistyped fields become null."""
    return _parse_payloads(records_df).drop("is_object")


def validate_messages(records_df: DataFrame) -> DataFrame:
    """Decode messages and add ``status``: 'valid', 'incomplete' (a null field) or 'unreadable' (not a JSON object)."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in MESSAGE_FIELDS)
    status = F.when(non_null_count == len(MESSAGE_FIELDS), "valid").when(
        F.col("is_object"), "incomplete"
    )
    return (
        _parse_payloads(records_df)
        .withColumn("status", status.otherwise("unreadable"))
        .drop("is_object")
    )


def enrich_messages(
    messages_df: DataFrame, users_df: DataFrame, probe: KeySampler | None = None
) -> DataFrame:
    """Join messages to users on id, returning one row per match and dropping messages from unknown users.

    Here and below, streaming input needs a ``probe`` that samples its messages so that skewed user ids can be split.
    """
    return lookup_join(messages_df, users_df, "id", probe=probe).select(
        *messages_df.columns, "name", "email", "quota"
    )


def filter_known_users(
    messages_df: DataFrame, users_df: DataFrame, probe: KeySampler | None = None
) -> DataFrame:
    """Return each message from a known user once, with the number of matching user rows as ``copies``."""
    return lookup_join(
        messages_df,
        users_df.groupBy("id").agg(F.count("*").alias("copies")),
        "id",
        probe=probe,
    )


def compute_window_totals(
    messages_df: DataFrame,
    users_df: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = ("id", "antenna_id", "app"),
    probe: KeySampler | None = None,
) -> DataFrame:
    """Sum known users' bytes per window by each of the ``keys``, using one scan, one shuffle and one state store."""
    key_structs = F.array(
        *[
            F.struct(F.lit(TOTAL_TYPES[key]).alias("type"), F.col(key).alias("key"))
            for key in keys
        ]
    )
    exploded_df = filter_known_users(messages_df, users_df, probe).select(
        "*", F.inline(key_structs)
    )
    totals_df = _group_by_window(exploded_df, window_seconds, "type", "key").agg(
        F.sum(F.col("bytes") * F.col("copies")).alias("value")
    )
    return totals_df.select("timestamp", F.col("key").alias("id"), "value", "type")


def aggregate_activity(
    messages_df: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Compute ``message_count`` and total bytes (``value``) per window and ``keys``, including unknown users."""
    agg_exprs = F.count("*").alias("message_count"), F.sum("bytes").alias("value")
    return (
        _group_by_window(messages_df, window_seconds, *keys)
        .agg(*agg_exprs)
        .select("timestamp", *keys, "message_count", "value")
    )


def compute_email_totals(user_activity_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute total bytes and the message-weighted mean ``quota`` per window and email.

    Expects the output of ``aggregate_activity`` by user id. Pre-aggregating avoids join skew, since each user
    contributes only one row per window.
    """
    accounts_df = users_df.groupBy("id", "email").agg(
        F.count("*").alias("copies"),
        F.count("quota").alias("quota_count"),
        F.sum(F.col("quota").cast("double")).alias("quota_sum"),
    )
    quota_sum, quota_count = (
        F.sum(F.col(name) * F.col("message_count"))
        for name in ("quota_sum", "quota_count")
    )
    total_bytes = F.sum(F.col("value") * F.col("copies"))
    mean_quota = F.try_divide(quota_sum, quota_count)
    by_email = user_activity_df.join(accounts_df, "id").groupBy(
        "timestamp", F.col("email").alias("id")
    )
    return by_email.agg(
        total_bytes.alias("value"),
        F.lit(TOTAL_TYPES["email"]).alias("type"),
        mean_quota.alias("quota"),
    )


def build_hourly_report(messages_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Sum known users' bytes per hour by antenna and by email. Email totals include the mean ``quota``.

    Messages are scanned once and pre-aggregated by hour, user and antenna. Both totals are rolled up from that result.
    """
    activity_df = durable(
        aggregate_activity(messages_df, ["id", "antenna_id"], SECONDS_PER_HOUR)
    )
    antenna_totals_df = compute_window_totals(
        activity_df.withColumnRenamed("value", "bytes"),
        users_df,
        SECONDS_PER_HOUR,
        ["antenna_id"],
    )
    user_activity_df = activity_df.groupBy("timestamp", "id").agg(
        *[F.sum(name).alias(name) for name in ("message_count", "value")]
    )
    return antenna_totals_df.unionByName(
        compute_email_totals(user_activity_df, users_df), allowMissingColumns=True
    )


def compute_hourly_totals(messages_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Sum known users' bytes per hour by antenna and by email."""
    return build_hourly_report(messages_df, users_df).drop("quota")


def find_quota_breaches(messages_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the hours in which an email's ``usage`` exceeds the mean ``quota`` over its stored messages."""
    return filter_over_quota(
        compute_email_totals(
            aggregate_activity(messages_df, ["id"], SECONDS_PER_HOUR), users_df
        )
    )


def filter_over_quota(totals_df: DataFrame) -> DataFrame:
    """Return ``(email, usage, quota, timestamp)`` for totals that strictly exceed a non-null quota."""
    over_quota_df = totals_df.filter(F.col("value") > F.col("quota"))
    return over_quota_df.select(
        F.col("id").alias("email"), F.col("value").alias("usage"), "quota", "timestamp"
    )


def _parse_payloads(records_df: DataFrame) -> DataFrame:
    """Add the message fields and ``is_object``, which is true if the payload is exactly one JSON object."""
    json_text = _quote_text_fields(F.col("value").cast("string"))
    json_array = F.concat(F.lit("["), json_text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.from_json(
        json_array,
        ArrayType(StructType.fromDDL(PAYLOAD_SCHEMA).add(_END_SENTINEL, "boolean")),
        _STRICT_JSON,
    )
    # Use explode so the payload is parsed once; a plain projection would be re-evaluated by every downstream filter.
    parsed_df = records_df.withColumn("_parsed", F.explode(F.array(parsed)))
    elements = F.col("_parsed")
    payload = F.when(
        (F.array_size(elements) == 2) & F.get(elements, 1)[_END_SENTINEL],
        F.get(elements, 0),
    )
    fields = {name: payload[name] for name in MESSAGE_FIELDS} | {
        "timestamp": from_epoch_seconds(payload["timestamp"])
    }
    return parsed_df.withColumns(fields | {"is_object": payload.isNotNull()}).drop(
        "_parsed"
    )


def _quote_text_fields(payload: Column) -> Column:
    """Quote numeric values in string fields so Spark's parser does not normalise them (e.g. 1.50 to 1.5)."""
    field_patterns = (
        "".join(rf"(?:{c}|\\u00(?i:{ord(c):x}))" for c in name)
        for name in ("id", "antenna_id", "app")
    )
    return F.regexp_replace(
        payload,
        rf'("(?:{"|".join(field_patterns)})"\s*+:\s*+)({_JSON_NUMBER})',
        '$1"$2"',
    )


def _group_by_window(
    messages_df: DataFrame, window_seconds: int, *keys: str
) -> GroupedData:
    """Group messages by window start (as ``timestamp``) and ``keys``, dropping those with a null timestamp."""
    timestamped_df = messages_df.filter(F.col("timestamp").isNotNull())
    window_start = period_start(F.col("timestamp"), window_seconds).alias("timestamp")
    if not messages_df.isStreaming:
        return timestamped_df.groupBy(window_start, *keys)
    # The initial watermark is the epoch. Clamp event time so pre-epoch windows close with the first window after it
    # instead of being dropped as late.
    event_time = F.greatest("timestamp", F.timestamp_seconds(F.lit(0)))
    watermarked_df = timestamped_df.withColumn("clock", event_time).withWatermark(
        "clock", ALLOWED_LATENESS
    )
    return watermarked_df.groupBy(
        F.window("clock", f"{window_seconds} seconds"), window_start, *keys
    )
