"""Reference SQL (DuckDB dialect) for the order-topic queries.

Each constant reads the table ``order_messages`` and states the final result
of a query: the streaming ones as the aggregate over every message present,
which is what the stream holds once it has processed them all. Queries whose
result carries the wall-clock time of a run (the snapshot and the history
entry) have no entry here.
"""

from __future__ import annotations

from fleetpulse.plans.batch_sql import CLEAN_CTE, PREPARED_CTE, half_up_mean_sql

# One row per message: the value as text when it is one JSON object.
MESSAGE_TEXT_SQL = "CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END"


def _field(name: str) -> str:
    return f"(v->>'$.\"{name}\"')"


_FIELDS = {
    "courier_id": "Delivery_person_ID",
    "rating": "Delivery_person_Ratings",
    "weather": "Weather_conditions",
    "traffic": "Road_traffic_density",
    "vehicle": "Type_of_vehicle",
    "order_type": "Type_of_order",
    "festival": "Festival",
    "city": "City",
    "time_taken": "Time_taken (min)",
    "event_timestamp": "event_timestamp",
}


def duration_sql(text: str) -> str:
    stripped = f"trim(regexp_replace({text}, '\\(min\\)\\s*', '', 'g'), ' \t\n\r')"
    return f"CASE WHEN isfinite(TRY_CAST({stripped} AS DOUBLE)) THEN TRY_CAST({stripped} AS DOUBLE) END"


def _event_time(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END"
    )


DECODED_CTE = (
    f"msg AS (SELECT partition, \"offset\", \"timestamp\", {MESSAGE_TEXT_SQL} AS v FROM order_messages), "
    "decoded AS (SELECT partition, \"offset\", \"timestamp\", v, v->>'$.ID' AS order_key, "
    + ", ".join(f"{_field(src)} AS {name}" for name, src in _FIELDS.items())
    + " FROM msg)"
)

EVENTS_CTE = (
    DECODED_CTE
    + f", events AS (SELECT *, trim(weather, ' ') AS w, {duration_sql('time_taken')} AS minutes "
    f"FROM decoded WHERE {duration_sql('time_taken')} IS NOT NULL)"
)

_MEAN = half_up_mean_sql("sum(CAST(minutes AS DECIMAL(28,6)))", "count(minutes)")

DECODE_ORDER_EVENTS_SQL = (
    f"WITH {DECODED_CTE} SELECT partition, \"offset\", " + ", ".join(_FIELDS) + " FROM decoded"
)

UNDECODABLE_MESSAGES_SQL = (
    f"WITH {DECODED_CTE} SELECT partition, \"offset\", CASE WHEN v IS NULL THEN 'malformed' "
    f"ELSE 'no_duration' END AS reason FROM decoded WHERE v IS NULL OR {duration_sql('time_taken')} IS NULL"
)

LIVE_WEATHER_MONITOR_SQL = (
    f"WITH {EVENTS_CTE} SELECT w AS weather, count(*) AS count, {_MEAN} AS avg_delivery_min "
    "FROM events GROUP BY w ORDER BY w NULLS FIRST"
)

LIVE_DASHBOARD_KPIS_CORE_SQL = (
    f"WITH s AS ({LIVE_WEATHER_MONITOR_SQL}) SELECT coalesce(sum(count), 0) AS total_orders, "
    "coalesce(sum(count), 0) * 6 AS orders_per_minute, "
    f"{half_up_mean_sql('sum(CAST(avg_delivery_min AS DECIMAL(28,6)))', 'count(avg_delivery_min)')} "
    "AS current_avg_delivery_min FROM s"
)

WEATHER_TOTALS_SQL = (
    f"SELECT weather, count FROM ({LIVE_WEATHER_MONITOR_SQL}) WHERE weather IS NOT NULL AND weather <> ''"
)

WEATHER_BY_VOLUME_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY count DESC, weather NULLS FIRST) AS INT) AS position "
    f"FROM ({LIVE_WEATHER_MONITOR_SQL}) ORDER BY position"
)

WEATHER_BY_DURATION_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY avg_delivery_min DESC NULLS LAST, weather NULLS FIRST) AS INT) "
    f"AS position FROM ({LIVE_WEATHER_MONITOR_SQL}) ORDER BY position"
)

COURIER_LIVE_STATS_SQL = (
    f"WITH {EVENTS_CTE} SELECT courier_id, count(*) AS orders, {_MEAN} AS avg_delivery_min "
    "FROM events GROUP BY courier_id"
)

ORDERS_PER_MINUTE_WINDOWS_SQL = (
    f"WITH {DECODED_CTE}, t AS (SELECT {_event_time('event_timestamp')} AS et FROM decoded) "
    "SELECT date_trunc('minute', et) AS window_start, count(*) AS orders FROM t WHERE et IS NOT NULL "
    "GROUP BY 1 ORDER BY 1"
)

RECENT_WEIGHTED_MEAN_SQL = (
    f"WITH {EVENTS_CTE}, t AS (SELECT {_event_time('event_timestamp')} AS et, minutes FROM events), "
    "w AS (SELECT date_trunc('minute', et) - INTERVAL (k) MINUTE AS window_start, minutes "
    "FROM t, range(5) r(k) WHERE et IS NOT NULL) "
    "SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS orders, "
    f"{_MEAN} AS avg_delivery_min FROM w GROUP BY window_start ORDER BY window_start"
)

LATE_EVENT_AUDIT_SQL = (
    f"WITH {DECODED_CTE}, t AS (SELECT partition, \"offset\", {_event_time('event_timestamp')} AS event_time "
    "FROM decoded), m AS (SELECT *, max(event_time) OVER (PARTITION BY partition ORDER BY \"offset\" "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM t WHERE event_time IS NOT NULL) "
    "SELECT partition, \"offset\", event_time, CAST(epoch(prior) - epoch(event_time) AS BIGINT) AS behind_seconds "
    "FROM m WHERE epoch(prior) - epoch(event_time) > 600"
)

DEDUPLICATED_WEATHER_STATS_SQL = (
    f"WITH {DECODED_CTE}, ranked AS (SELECT *, CASE WHEN order_key IS NULL THEN 1 ELSE row_number() OVER "
    "(PARTITION BY order_key ORDER BY \"timestamp\", partition, \"offset\") END AS rn FROM decoded), "
    f"events AS (SELECT trim(weather, ' ') AS w, {duration_sql('time_taken')} AS minutes FROM ranked "
    f"WHERE rn = 1 AND {duration_sql('time_taken')} IS NOT NULL) "
    f"SELECT w AS weather, count(*) AS count, {_MEAN} AS avg_delivery_min FROM events GROUP BY w"
)

BATCH_LIVE_MEAN_CHECK_SQL = (
    f"WITH {PREPARED_CTE}, b AS (SELECT "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS batch_mean "
    f"FROM prepared), l AS ({LIVE_DASHBOARD_KPIS_CORE_SQL}) SELECT batch_mean, "
    "current_avg_delivery_min AS live_mean, "
    "CAST(round(CAST(current_avg_delivery_min AS DECIMAL(20,2)) - CAST(batch_mean AS DECIMAL(20,2)), 2) AS DOUBLE) "
    "AS difference FROM b, l"
)

LIVE_ORDERS_BY_ORDER_DATE_SQL = (
    f"WITH {EVENTS_CTE}, d AS (SELECT CASE WHEN regexp_full_match(v->>'$.Order_Date', '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
    "THEN CAST(try_strptime(v->>'$.Order_Date', '%Y-%m-%d') AS DATE) END AS order_date, minutes FROM events) "
    f"SELECT order_date, count(*) AS orders, {_MEAN} AS avg_delivery_min FROM d GROUP BY order_date "
    "ORDER BY order_date NULLS FIRST"
)

# Every delivery is spread out over its minutes: plain, and far too much for large topics.
ACTIVE_DELIVERIES_BY_MINUTE_SQL = (
    f"WITH {DECODED_CTE}, ranked AS (SELECT *, CASE WHEN order_key IS NULL THEN 1 ELSE row_number() OVER "
    "(PARTITION BY order_key ORDER BY \"timestamp\", partition, \"offset\") END AS rn FROM decoded), "
    f"t AS (SELECT {_event_time('event_timestamp')} AS et, {duration_sql('time_taken')} AS minutes FROM ranked WHERE rn = 1), "
    "m AS (SELECT unnest(generate_series(date_trunc('minute', et), et + INTERVAL 1441 MINUTE, INTERVAL 1 MINUTE)) AS minute, "
    "et, minutes FROM t WHERE et IS NOT NULL AND minutes > 0 AND minutes <= 1440) "
    f"SELECT minute, count(*) AS active, {_MEAN} AS avg_delivery_min FROM m "
    "WHERE minute >= et AND epoch(minute) < epoch(et) + minutes * 60 GROUP BY minute ORDER BY minute"
)

_WHITE = "' \t\n\r' || chr(160)"

REPLAY_ORDERS_TO_MONITOR_SQL = (
    f"WITH {CLEAN_CTE}, sent AS (SELECT trim(weather, {_WHITE}) AS weather, {duration_sql('time_taken')} AS minutes FROM clean) "
    f"SELECT weather, count(*) AS sent, count(minutes) AS counted, {_MEAN} AS avg_delivery_min FROM sent GROUP BY weather"
)

TOPIC_SQL: dict[str, str] = {
    "active_deliveries_by_minute": ACTIVE_DELIVERIES_BY_MINUTE_SQL,
    "replay_orders_to_monitor": REPLAY_ORDERS_TO_MONITOR_SQL,
    "live_orders_by_order_date": LIVE_ORDERS_BY_ORDER_DATE_SQL,
    "decode_order_events": DECODE_ORDER_EVENTS_SQL,
    "undecodable_messages": UNDECODABLE_MESSAGES_SQL,
    "live_weather_monitor": LIVE_WEATHER_MONITOR_SQL,
    "weather_totals": WEATHER_TOTALS_SQL,
    "weather_by_volume": WEATHER_BY_VOLUME_SQL,
    "weather_by_duration": WEATHER_BY_DURATION_SQL,
    "courier_live_stats": COURIER_LIVE_STATS_SQL,
    "orders_per_minute_windows": ORDERS_PER_MINUTE_WINDOWS_SQL,
    "recent_weighted_mean": RECENT_WEIGHTED_MEAN_SQL,
    "late_event_audit": LATE_EVENT_AUDIT_SQL,
    "deduplicated_weather_stats": DEDUPLICATED_WEATHER_STATS_SQL,
    "batch_live_mean_check": BATCH_LIVE_MEAN_CHECK_SQL,
}
