"""DuckDB SQL reference queries for the output of the streaming jobs over a single backlog."""

from tallymill.plans.traffic_sql import (
    BREACHES_PER_HOUR,
    DECODED_MESSAGES,
    TOTALS_PER_WINDOW,
    build_user_join_cte,
)

_WATERMARK = "(SELECT max(sent_at) FROM paired) - INTERVAL 15 SECONDS"

CLOSED_WINDOW_TOTALS = f"""
{build_user_join_cte(DECODED_MESSAGES)}
SELECT * FROM ({TOTALS_PER_WINDOW}) WHERE "timestamp" + INTERVAL 90 SECONDS <= {_WATERMARK}
"""

CLOSED_HOUR_BREACHES = f"""
{build_user_join_cte(DECODED_MESSAGES)}
SELECT * FROM ({BREACHES_PER_HOUR}) WHERE "timestamp" + INTERVAL 1 HOUR <= {_WATERMARK}
"""

ENRICHED_MESSAGES = f"""
SELECT message_id, "timestamp", id, antenna_id, bytes, app, name, email, quota
FROM ({DECODED_MESSAGES}) JOIN user_metadata USING (id)
"""
