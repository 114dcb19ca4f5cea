"""Reference SQL (DuckDB dialect) for landing the order topic and refreshing the clean orders table."""

from __future__ import annotations

from fleetpulse.plans.batch_sql import CLEAN_CTE, DURATION_BY_FACTOR_SQL, MISSING_TOKENS_SQL
from fleetpulse.plans.live_sql import MESSAGE_TEXT_SQL, duration_sql
from fleetpulse.schema import CLEAN_COLUMNS, EVENT_FIELDS, REQUIRED_COLUMNS

_COLUMNS = ", ".join(CLEAN_COLUMNS)
_FIELDS = ", ".join(
    f"CASE WHEN (v->>'$.\"{field}\"') NOT IN ({MISSING_TOKENS_SQL}) THEN v->>'$.\"{field}\"' END AS {column}" for field, column in EVENT_FIELDS
)
_CLOCK = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
_VALID = " AND ".join(
    [
        *[f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS],
        f"regexp_full_match(time_ordered, {_CLOCK}) AND regexp_full_match(time_picked, {_CLOCK})",
        "regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL",
        "isfinite(TRY_CAST(rating AS DOUBLE))",
    ]
)

LANDED_CTE = (
    f"texts AS (SELECT partition, \"offset\", \"timestamp\", {MESSAGE_TEXT_SQL} AS v FROM order_messages), "
    f"fields AS (SELECT partition, \"offset\", \"timestamp\", {_FIELDS} FROM texts), "
    f"first AS (SELECT * FROM fields WHERE {_VALID} "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY \"timestamp\", partition, \"offset\") = 1), "
    "landed AS (SELECT * REPLACE (CAST(rating AS DOUBLE) AS rating, CAST(order_date AS DATE) AS order_date) FROM "
    f"(SELECT {_COLUMNS} FROM first))"
)

INGEST_ORDER_TOPIC_SQL = f"WITH {LANDED_CTE} SELECT * FROM landed"

REFRESH_CLEAN_ORDERS_SQL = (
    f"WITH {CLEAN_CTE}, {LANDED_CTE} SELECT {_COLUMNS} FROM clean WHERE order_id NOT IN (SELECT order_id FROM landed) "
    "UNION ALL SELECT * FROM landed"
)


def _compared(column: str, side: str) -> str:
    if column == "time_taken":
        return duration_sql(f"{side}.time_taken")
    value = f"{side}.{column}"
    return value if column in ("rating", "order_date") else f"trim({value}, ' \t\n\r' || chr(160))"


_CHANGED = ", ".join(
    f"CASE WHEN bool_or(c.order_id IS NOT NULL AND {_compared(name, 'c')} IS DISTINCT FROM {_compared(name, 'n')}) THEN '{name}' END"
    for name in CLEAN_COLUMNS
)

CLEAN_ORDER_CHANGES_SQL = (
    f"WITH {CLEAN_CTE}, {LANDED_CTE} SELECT n.order_id, count(c.order_id) AS replaced_rows, "
    f"list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed FROM landed n LEFT JOIN clean c ON c.order_id = n.order_id GROUP BY n.order_id"
)

_FACTORS_AFTER_SQL = DURATION_BY_FACTOR_SQL.replace("FROM clean WHERE", "FROM refreshed WHERE").replace(
    ", prepared AS", f", {LANDED_CTE}, refreshed AS (SELECT {_COLUMNS} FROM clean WHERE order_id NOT IN "
    "(SELECT order_id FROM landed) UNION ALL SELECT * FROM landed), prepared AS"
)

REFRESH_BATCH_REPORTS_SQL = (
    f"SELECT coalesce(b.factor, a.factor) AS factor, coalesce(b.level, a.level) AS level, coalesce(b.orders, 0) AS orders_before, "
    "b.avg_min AS avg_min_before, coalesce(a.orders, 0) AS orders_after, a.avg_min AS avg_min_after "
    f"FROM ({DURATION_BY_FACTOR_SQL}) b FULL JOIN ({_FACTORS_AFTER_SQL}) a "
    "ON b.factor = a.factor AND b.level IS NOT DISTINCT FROM a.level ORDER BY factor, level NULLS FIRST"
)

REFRESH_SQL: dict[str, str] = {
    "ingest_order_topic": INGEST_ORDER_TOPIC_SQL,
    "refresh_clean_orders": REFRESH_CLEAN_ORDERS_SQL,
    "clean_order_changes": CLEAN_ORDER_CHANGES_SQL,
    "refresh_batch_reports": REFRESH_BATCH_REPORTS_SQL,
}
