"""The traffic reports in DuckDB SQL."""


def _build_json_integer_sql(field: str) -> str:
    is_integer = f"json_type(payload, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(payload ->> '{field}' AS BIGINT) END"


DECODED_MESSAGES = f"""
SELECT message_id, arrived_at, payload IS NOT NULL AS readable,
       make_timestamp({_build_json_integer_sql("timestamp")} * 1000000) AS "timestamp",
       payload ->> 'id' AS id, payload ->> 'antenna_id' AS antenna_id,
       {_build_json_integer_sql("bytes")} AS bytes, payload ->> 'app' AS app
FROM (SELECT *, CASE WHEN json_valid(value) AND ltrim(value) LIKE '{{%' THEN value END AS payload FROM antenna_messages)
"""


def build_user_join_cte(messages_sql: str) -> str:
    """Build a ``WITH`` clause joining timestamped messages to users on id and adding window and hour start times."""
    return f"""
    WITH paired AS (
        SELECT m."timestamp" AS sent_at, m.id, m.antenna_id, m.app, m.bytes, u.email, u.quota,
               time_bucket(INTERVAL 90 SECONDS, m."timestamp", TIMESTAMP '1970-01-01') AS window_start,
               date_trunc('hour', m."timestamp") AS hour_start
        FROM ({messages_sql}) m JOIN user_metadata u USING (id)
        WHERE m."timestamp" IS NOT NULL)
    """


def _build_totals_sql(period_column: str, type_by_key: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT {period_column} AS "timestamp", {key} AS id, sum(bytes)::BIGINT AS value, '{total_type}' AS type
            FROM paired GROUP BY {period_column}, {key}"""
        for key, total_type in type_by_key.items()
    )


TOTALS_PER_WINDOW = _build_totals_sql(
    "window_start",
    {"id": "TotalById", "antenna_id": "TotalByAntenna_id", "app": "TotalByApp"},
)
TOTALS_PER_HOUR = _build_totals_sql(
    "hour_start", {"antenna_id": "TotalByAntenna_id", "email": "TotalByEmail"}
)
BREACHES_PER_HOUR = """
SELECT email, sum(bytes)::BIGINT AS usage, avg(quota) AS quota, hour_start AS "timestamp"
FROM paired GROUP BY email, hour_start HAVING sum(bytes) > avg(paired.quota)
"""

_ARCHIVE_CTE = build_user_join_cte("SELECT * FROM antenna_archive")

STORED_USERS = "SELECT id, name, email, quota FROM user_metadata"
ARCHIVE_WINDOW_TOTALS = _ARCHIVE_CTE + TOTALS_PER_WINDOW
ARCHIVE_HOURLY_TOTALS = _ARCHIVE_CTE + TOTALS_PER_HOUR
ARCHIVE_QUOTA_BREACHES = _ARCHIVE_CTE + BREACHES_PER_HOUR

MESSAGE_STATUSES = f"""
SELECT message_id, "timestamp", id, antenna_id, bytes, app,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN "timestamp" IS NULL OR id IS NULL OR antenna_id IS NULL OR bytes IS NULL OR app IS NULL
            THEN 'incomplete' ELSE 'valid' END AS status
FROM ({DECODED_MESSAGES})
"""

PARTITION_SUMMARY = """
SELECT year, month, day, hour, count(*) AS row_count, sum(bytes)::BIGINT AS total_bytes,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM antenna_archive GROUP BY ALL
"""
