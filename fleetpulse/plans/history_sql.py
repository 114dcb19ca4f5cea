"""Reference SQL (DuckDB dialect) for the history-log queries.

Each constant reads the table ``monitor_history`` (``line_no``, ``value``),
parses every non-blank line as a history JSON object and states what the
query returns, independently of the Spark plans.
"""

from __future__ import annotations

ENTRIES_CTE = (
    "entries AS (SELECT line_no, CAST(value->>'batch_id' AS BIGINT) AS batch_id, "
    "value->>'updated_at' AS updated_at, CAST(value->>'total_orders' AS BIGINT) AS total_orders, "
    "CAST(value->>'orders_per_min' AS BIGINT) AS orders_per_min, "
    "CAST(value->>'avg_delivery_min' AS DOUBLE) AS avg_delivery_min, "
    "json_transform(value->'weather_totals', '\"MAP(VARCHAR, BIGINT)\"') AS weather_totals "
    "FROM monitor_history WHERE trim(value, ' \t\r\n') <> '')"
)

LATEST_CTE = (
    ENTRIES_CTE
    + ", latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY batch_id ORDER BY line_no DESC) AS rn FROM entries) WHERE rn = 1)"
)

READ_MONITOR_HISTORY_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM entries"

HISTORY_TREND_SQL = (
    f"WITH {LATEST_CTE} SELECT batch_id, total_orders, orders_per_min, avg_delivery_min "
    "FROM latest ORDER BY batch_id"
)

HISTORY_LATEST_FIRST_SQL = (
    f"WITH {LATEST_CTE} SELECT batch_id, updated_at, total_orders, orders_per_min, avg_delivery_min, "
    "weather_totals, row_number() OVER (ORDER BY batch_id DESC) AS position FROM latest ORDER BY position"
)

HISTORY_NEW_ORDERS_PER_BATCH_SQL = (
    f"WITH {LATEST_CTE} SELECT batch_id, total_orders, "
    "total_orders - lag(total_orders) OVER (ORDER BY batch_id) AS new_orders FROM latest ORDER BY batch_id"
)

HISTORY_REPLAYED_BATCHES_SQL = (
    f"WITH {ENTRIES_CTE} SELECT batch_id, count(*) AS entries, "
    "arg_min({'u': updated_at}, line_no).u AS first_updated_at, arg_max({'u': updated_at}, line_no).u AS last_updated_at, "
    "count(DISTINCT (coalesce(CAST(total_orders AS VARCHAR), '<null>'), "
    "coalesce(CAST(orders_per_min AS VARCHAR), '<null>'), coalesce(CAST(avg_delivery_min AS VARCHAR), '<null>'), "
    "coalesce(CAST(list_sort(map_entries(weather_totals)) AS VARCHAR), '<null>'))) = 1 AS same_values "
    "FROM entries GROUP BY batch_id HAVING count(*) > 1"
)

HISTORY_SQL: dict[str, str] = {
    "read_monitor_history": READ_MONITOR_HISTORY_SQL,
    "history_trend": HISTORY_TREND_SQL,
    "history_latest_first": HISTORY_LATEST_FIRST_SQL,
    "history_new_orders_per_batch": HISTORY_NEW_ORDERS_PER_BATCH_SQL,
    "history_replayed_batches": HISTORY_REPLAYED_BATCHES_SQL,
}
