"""Reference SQL (DuckDB dialect) stating what each batch report returns.

Each constant is a self-contained query over the table ``delivery_orders``,
written independently of the Spark plans so tests can compare the two. The
common steps are spelled out once as CTE text: missing tokens, the cleaning
rules, duration parsing and trimming. Means are rounded half up from an
exact decimal sum with integer arithmetic, so ties such as 10.075 round up.
"""

from __future__ import annotations

MISSING_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

_RAW_COLUMNS = (
    "order_id courier_id courier_age rating restaurant_lat restaurant_lon drop_lat drop_lon "
    "order_date time_ordered time_picked weather traffic vehicle_condition order_type vehicle "
    "multiple_deliveries festival city time_taken"
).split()

_REQUIRED = (
    "order_id courier_id rating order_date time_ordered time_picked weather traffic "
    "order_type vehicle festival time_taken"
).split()


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _clock_ok(c: str) -> str:
    return (
        f"(coalesce(regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{1,2}}'), false) "
        f"AND TRY_CAST(split_part({c}, ':', 1) AS INT) <= 23 AND TRY_CAST(split_part({c}, ':', 2) AS INT) <= 59)"
    )


def _clock_norm(c: str) -> str:
    return (
        f"lpad(split_part({c}, ':', 1), 2, '0') || ':' || lpad(split_part({c}, ':', 2), 2, '0') || ':00'"
    )


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED)
_TIMES_OK = f"{_clock_ok('time_ordered')} AND {_clock_ok('time_picked')}"
_DURATION = (
    "CASE WHEN isfinite(TRY_CAST(trim(regexp_replace(time_taken, '\\(min\\)\\s*', '', 'g'), ' \t\n\r') AS DOUBLE)) "
    "THEN TRY_CAST(trim(regexp_replace(time_taken, '\\(min\\)\\s*', '', 'g'), ' \t\n\r') AS DOUBLE) END"
)

RAW_CTE = f"raw AS (SELECT {', '.join(_nulled(c) for c in _RAW_COLUMNS)} FROM delivery_orders)"

CLEAN_CTE = (
    RAW_CTE
    + ", clean AS (SELECT order_id, courier_id, TRY_CAST(rating AS DOUBLE) AS rating, "
    "CAST(strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date, "
    f"{_clock_norm('time_ordered')} AS time_ordered, {_clock_norm('time_picked')} AS time_picked, "
    "weather, traffic, order_type, vehicle, festival, time_taken, city "
    f"FROM raw WHERE {_COMPLETE} AND {_TIMES_OK})"
)

PREPARED_CTE = (
    CLEAN_CTE
    + ", prepared AS (SELECT order_id, courier_id, rating, order_date, trim(weather, ' ') AS weather, "
    "trim(traffic, ' ') AS traffic, trim(order_type, ' ') AS order_type, trim(vehicle, ' ') AS vehicle, "
    "trim(festival, ' ') AS festival, trim(city, ' ') AS city, "
    f"{_DURATION} AS delivery_time_min FROM clean WHERE {_DURATION} > 0)"
)


def half_up_mean_sql(total: str, count: str, places: int = 2) -> str:
    """Half-up rounding of total / count with exact integer arithmetic (DuckDB)."""
    scale = 10**places
    micro = f"CAST(round(CAST({total} AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    return (
        f"CASE WHEN {count} > 0 THEN sign({micro}) * "
        f"((abs({micro}) * {2 * scale} + CAST({count} AS HUGEINT) * 1000000) "
        f"// (2 * CAST({count} AS HUGEINT) * 1000000)) / {float(scale)} END"
    )


def _summary(keys: str, order: str = "") -> str:
    mean = half_up_mean_sql("sum(CAST(delivery_time_min AS DECIMAL(28,6)))", "count(delivery_time_min)")
    return (
        f"WITH {PREPARED_CTE} SELECT {keys}, {mean} AS avg_min, CAST(count(*) AS BIGINT) AS orders "
        f"FROM prepared GROUP BY {keys} {order}"
    )


READ_RAW_ORDERS_SQL = f"WITH {RAW_CTE} SELECT * FROM raw"

NULL_PROFILE_SQL = f"WITH {RAW_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM raw"
    for c in _REQUIRED
)

_USABLE = f"coalesce({_DURATION} > 0, false)"

CLEANING_FUNNEL_SQL = (
    f"WITH {RAW_CTE}, c AS (SELECT count(*) AS raw, count(*) FILTER (WHERE {_COMPLETE}) AS complete, "
    f"count(*) FILTER (WHERE {_COMPLETE} AND {_TIMES_OK}) AS valid_times, "
    f"count(*) FILTER (WHERE {_COMPLETE} AND {_TIMES_OK} AND {_USABLE}) AS valid_duration FROM raw) "
    "SELECT 'raw' AS stage, CAST(raw AS BIGINT) AS n_rows FROM c "
    "UNION ALL SELECT 'complete', complete FROM c "
    "UNION ALL SELECT 'valid_times', valid_times FROM c "
    "UNION ALL SELECT 'valid_duration', valid_duration FROM c"
)

REJECTED_ORDERS_SQL = (
    f"WITH {RAW_CTE} SELECT order_id, CASE WHEN NOT ({_COMPLETE}) THEN 'incomplete' "
    f"WHEN NOT ({_TIMES_OK}) THEN 'bad_time' ELSE 'bad_duration' END AS reason FROM raw "
    f"WHERE NOT ({_COMPLETE} AND {_TIMES_OK} AND {_USABLE})"
)

ORDER_ID_DUPLICATES_SQL = (
    "SELECT order_id, CAST(count(*) AS BIGINT) AS copies, "
    f"CAST(count(DISTINCT ({', '.join(_RAW_COLUMNS)})) AS BIGINT) AS versions "
    "FROM delivery_orders GROUP BY order_id HAVING count(*) > 1"
)

_DOMAINS = {
    "weather": "'Fog', 'Stormy', 'Sandstorms', 'Windy', 'Cloudy', 'Sunny'",
    "traffic": "'Jam', 'High', 'Medium', 'Low'",
    "order_type": "'Snack', 'Meal', 'Drinks', 'Buffet'",
    "vehicle": "'motorcycle', 'scooter', 'electric_scooter'",
    "festival": "'Yes', 'No'",
}

CATEGORY_DOMAIN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM delivery_orders "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({d}) GROUP BY {c}"
    for c, d in _DOMAINS.items()
)

CLEAN_DELIVERY_ORDERS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

PREPARED_ORDERS_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

DURATION_BY_ORDER_TYPE_SQL = _summary("order_type", "ORDER BY avg_min DESC, order_type NULLS FIRST")
DURATION_BY_VEHICLE_SQL = _summary("vehicle", "ORDER BY avg_min, vehicle NULLS FIRST")
DURATION_BY_TRAFFIC_SQL = _summary("traffic", "ORDER BY avg_min DESC, traffic NULLS FIRST")
DURATION_BY_FESTIVAL_SQL = _summary("festival")
DURATION_BY_WEATHER_TRAFFIC_SQL = _summary(
    "weather, traffic", "ORDER BY avg_min DESC, weather NULLS FIRST, traffic NULLS FIRST"
)
DURATION_BY_ORDER_DATE_SQL = _summary("order_date", "ORDER BY order_date")

WORST_CONDITIONS_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY avg_min DESC, weather NULLS FIRST, traffic NULLS FIRST) AS INT) "
    f"AS position FROM ({DURATION_BY_WEATHER_TRAFFIC_SQL}) ORDER BY position LIMIT 10"
)

_FACTOR_UNION = " UNION ALL ".join(
    f"SELECT '{f}' AS factor, {f} AS level, delivery_time_min FROM prepared"
    for f in ("weather", "traffic", "vehicle", "city", "festival")
)

DURATION_BY_FACTOR_SQL = (
    f"WITH {PREPARED_CTE}, long AS ({_FACTOR_UNION}) SELECT factor, level, "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS avg_min, "
    "CAST(count(*) AS BIGINT) AS orders FROM long GROUP BY factor, level "
    "ORDER BY factor, avg_min DESC, level NULLS FIRST"
)

FACTOR_SPREAD_RANKING_SQL = (
    f"WITH s AS ({DURATION_BY_FACTOR_SQL}), f AS (SELECT factor, CAST(count(*) AS BIGINT) AS levels, "
    # The level is wrapped in a struct so that a null level can be the answer.
    "arg_min({'l': level}, (-avg_min, level IS NULL, level)).l AS slowest_level, "
    "arg_min({'l': level}, (avg_min, level IS NULL, level)).l AS fastest_level, "
    "CAST(round(max(CAST(avg_min AS DECIMAL(20,2))) - min(CAST(avg_min AS DECIMAL(20,2))), 2) AS DOUBLE) AS spread "
    "FROM s GROUP BY factor) SELECT *, CAST(row_number() OVER (ORDER BY spread DESC, factor) AS INT) AS rank "
    "FROM f ORDER BY rank"
)

_COURIERS = (
    f"WITH {PREPARED_CTE}, sc AS (SELECT courier_id, "
    f"{half_up_mean_sql('sum(CAST(rating AS DECIMAL(28,6)))', 'count(rating)')} AS avg_rating, "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS avg_min, "
    "CAST(count(*) AS BIGINT) AS orders FROM prepared GROUP BY courier_id HAVING count(*) >= 5)"
)

COURIER_SCORECARD_SQL = f"{_COURIERS} SELECT * FROM sc"

TOP_COURIERS_SQL = (
    f"{_COURIERS} SELECT *, CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, courier_id) AS INT) "
    "AS position FROM sc ORDER BY position LIMIT 10"
)

BOTTOM_COURIERS_SQL = (
    f"{_COURIERS} SELECT *, CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS FIRST, courier_id) AS INT) "
    "AS position FROM sc ORDER BY position LIMIT 10"
)

COURIER_COHORT_GAP_SQL = (
    f"WITH t AS ({TOP_COURIERS_SQL}), b AS ({BOTTOM_COURIERS_SQL}) "
    f"SELECT 'top' AS cohort, CAST(count(*) AS BIGINT) AS couriers, "
    f"{half_up_mean_sql('sum(CAST(avg_min AS DECIMAL(28,6)))', 'count(avg_min)')} AS avg_min FROM t "
    f"UNION ALL SELECT 'bottom', CAST(count(*) AS BIGINT), "
    f"{half_up_mean_sql('sum(CAST(avg_min AS DECIMAL(28,6)))', 'count(avg_min)')} FROM b"
)

BUSIEST_COURIERS_SQL = (
    f"WITH {PREPARED_CTE} SELECT courier_id, CAST(count(*) AS BIGINT) AS orders, "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS avg_min, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, courier_id NULLS FIRST) AS INT) AS position "
    "FROM prepared GROUP BY courier_id ORDER BY position LIMIT 10"
)

RATING_SPEED_CORRELATION_SQL = (
    f"WITH {PREPARED_CTE}, c AS (SELECT courier_id, avg(rating) AS r, avg(delivery_time_min) AS m "
    "FROM prepared GROUP BY courier_id HAVING count(*) >= 5 AND avg(rating) IS NOT NULL) "
    "SELECT CAST(count(*) AS BIGINT) AS couriers, CASE WHEN count(*) >= 2 AND var_pop(r) > 0 AND var_pop(m) > 0 "
    "THEN corr(r, m) END AS correlation FROM c"
)

FESTIVAL_GAP_SQL = (
    f"WITH {PREPARED_CTE}, s AS (SELECT "
    "sum(CAST(delivery_time_min AS DECIMAL(28,6))) FILTER (WHERE festival = 'Yes') AS sy, "
    "count(*) FILTER (WHERE festival = 'Yes') AS ny, "
    "sum(CAST(delivery_time_min AS DECIMAL(28,6))) FILTER (WHERE festival = 'No') AS sn, "
    "count(*) FILTER (WHERE festival = 'No') AS nn FROM prepared) "
    f"SELECT {half_up_mean_sql('sy', 'ny')} AS yes_avg_min, {half_up_mean_sql('sn', 'nn')} AS no_avg_min, "
    f"CASE WHEN ny > 0 AND nn > 0 THEN {half_up_mean_sql('sy * nn - sn * ny', 'ny * nn')} END AS gap_min FROM s"
)

_NEAREST_RANK = (
    "(SELECT min(delivery_time_min) FROM (SELECT delivery_time_min, "
    "count(*) OVER (ORDER BY delivery_time_min RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le "
    "FROM prepared) WHERE le >= {q} * (SELECT count(*) FROM prepared))"
)

DURATION_DISTRIBUTION_EXACT_SQL = (
    f"WITH {PREPARED_CTE} SELECT "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS mean, "
    "round(stddev_samp(delivery_time_min), 2) AS std_dev, min(delivery_time_min) AS min, "
    "max(delivery_time_min) AS max, "
    + ", ".join(
        f"{_NEAREST_RANK.format(q=q)} AS {n}"
        for q, n in ((0.25, "p25"), (0.5, "p50_median"), (0.75, "p75"), (0.9, "p90"), (0.95, "p95"))
    )
    + ", CAST(count(*) AS BIGINT) AS total_orders FROM prepared"
)

_P90 = f"WITH {PREPARED_CTE}, t AS (SELECT {_NEAREST_RANK.format(q=0.9)} AS p90)"

SLOW_TAIL_ORDERS_SQL = (
    f"{_P90} SELECT order_id, courier_id, weather, traffic, vehicle, delivery_time_min, p90 "
    "FROM prepared, t WHERE delivery_time_min >= p90"
)

BOTTLENECK_CONDITIONS_SQL = (
    f"SELECT weather, traffic, vehicle, CAST(count(*) AS BIGINT) AS count FROM ({SLOW_TAIL_ORDERS_SQL}) "
    "GROUP BY weather, traffic, vehicle ORDER BY count DESC, weather NULLS FIRST, traffic NULLS FIRST, vehicle NULLS FIRST"
)

TOP_BOTTLENECKS_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY count DESC, weather NULLS FIRST, traffic NULLS FIRST, "
    f"vehicle NULLS FIRST) AS INT) AS position FROM ({BOTTLENECK_CONDITIONS_SQL}) ORDER BY position LIMIT 10"
)

BOTTLENECK_RATES_SQL = (
    f"{_P90} SELECT weather, traffic, vehicle, CAST(count(*) AS BIGINT) AS orders, "
    "CAST(count(*) FILTER (WHERE delivery_time_min >= p90) AS BIGINT) AS slow_orders, "
    f"{half_up_mean_sql('count(*) FILTER (WHERE delivery_time_min >= p90)', 'count(*)', 4)} AS slow_share "
    "FROM prepared, t GROUP BY weather, traffic, vehicle"
)

_MINUTE_OF_DAY = "(CAST(substr({c}, 1, 2) AS INT) * 60 + CAST(substr({c}, 4, 2) AS INT))"

PICKUP_DELAY_BY_TRAFFIC_SQL = (
    f"WITH {CLEAN_CTE}, d AS (SELECT trim(traffic, ' ') AS traffic, "
    f"(({_MINUTE_OF_DAY.format(c='time_picked')} - {_MINUTE_OF_DAY.format(c='time_ordered')} + 720) % 1440 + 1440) % 1440 - 720 "
    "AS delay FROM clean) SELECT traffic, CAST(count(*) AS BIGINT) AS orders, "
    f"{half_up_mean_sql('sum(CAST(delay AS DECIMAL(28,6)))', 'count(delay)')} AS avg_pickup_min, "
    "CAST(max(delay) AS BIGINT) AS max_pickup_min FROM d GROUP BY traffic "
    "ORDER BY avg_pickup_min DESC, traffic NULLS FIRST"
)

DURATION_BY_HOUR_OF_DAY_SQL = (
    f"WITH {CLEAN_CTE}, p AS (SELECT CAST(substr(time_ordered, 1, 2) AS INT) AS hour, "
    f"{_DURATION} AS delivery_time_min FROM clean WHERE {_DURATION} > 0) SELECT hour, "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS avg_min, "
    "CAST(count(*) AS BIGINT) AS orders FROM p GROUP BY hour ORDER BY hour"
)

COURIER_TREND_BY_WEEK_SQL = (
    f"WITH {PREPARED_CTE}, w AS (SELECT courier_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS avg_min, "
    "CAST(count(*) AS BIGINT) AS orders FROM prepared GROUP BY 1, 2) "
    "SELECT courier_id, week_start, orders, avg_min FROM w "
    "QUALIFY sum(orders) OVER (PARTITION BY courier_id) >= 5 ORDER BY courier_id NULLS FIRST, week_start NULLS FIRST"
)

COURIER_VS_CONDITIONS_SQL = (
    f"WITH {PREPARED_CTE}, u AS (SELECT courier_id, delivery_time_min, avg(delivery_time_min) OVER "
    "(PARTITION BY weather, traffic, vehicle, festival) AS usual FROM prepared) "
    "SELECT courier_id, count(*) AS orders, avg(delivery_time_min) AS avg_min, avg(usual) AS expected_min, "
    "avg(delivery_time_min) / avg(usual) AS ratio FROM u GROUP BY courier_id HAVING count(*) >= 5"
)


def _degrees(c: str, most: int) -> str:
    number = f"TRY_CAST(trim({c}, ' \t\n\r' || chr(160)) AS DOUBLE)"
    return f"CASE WHEN abs({number}) <= {most} THEN {number} END"


DURATION_BY_DISTANCE_SQL = (
    f"WITH {RAW_CTE}, p AS (SELECT {_DURATION} AS delivery_time_min, "
    f"{_degrees('restaurant_lat', 90)} AS a1, {_degrees('restaurant_lon', 180)} AS o1, "
    f"{_degrees('drop_lat', 90)} AS a2, {_degrees('drop_lon', 180)} AS o2 "
    f"FROM raw WHERE {_COMPLETE} AND {_TIMES_OK} AND {_DURATION} > 0), "
    "h AS (SELECT delivery_time_min, CASE WHEN NOT (a1 = 0 AND o1 = 0) AND NOT (a2 = 0 AND o2 = 0) THEN "
    "sin(radians(a2 - a1) / 2) ^ 2 + cos(radians(a1)) * cos(radians(a2)) * sin(radians(o2 - o1) / 2) ^ 2 END AS h FROM p), "
    "d AS (SELECT delivery_time_min, 2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS km FROM h) "
    "SELECT CAST(CASE WHEN km < 5 THEN 0 WHEN km < 10 THEN 5 WHEN km < 15 THEN 10 WHEN km < 20 THEN 15 "
    "WHEN km IS NOT NULL THEN 20 END AS INT) AS from_km, count(*) AS orders, avg(km) AS avg_km, "
    f"{half_up_mean_sql('sum(CAST(delivery_time_min AS DECIMAL(28,6)))', 'count(delivery_time_min)')} AS avg_min "
    "FROM d GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

COURIER_SHIFTS_SQL = (
    f"WITH {CLEAN_CTE}, t AS (SELECT courier_id, {_DURATION} AS minutes, "
    "CAST(order_date AS TIMESTAMP) + CAST(time_ordered AS INTERVAL) AS placed, CAST(time_picked AS INTERVAL) AS clock FROM clean), "
    "n AS (SELECT courier_id, minutes, placed, unnest([-1, 0, 1]) AS day, clock, row_number() OVER () AS id FROM t WHERE minutes > 0 AND minutes <= 1440), "
    "p AS (SELECT courier_id, minutes, CAST(date_trunc('day', placed) AS TIMESTAMP) + clock + to_days(CAST(day AS INT)) AS pickup, placed, id FROM n), "
    "d AS (SELECT courier_id, pickup, pickup + to_seconds(CAST(floor(CAST(minutes AS DECIMAL(28,12)) * 60) AS BIGINT)) AS done FROM p "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(epoch(pickup) - epoch(placed)), pickup DESC) = 1), "
    "b AS (SELECT *, max(done) OVER (PARTITION BY courier_id ORDER BY pickup, done ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d), "
    "s AS (SELECT *, sum(CASE WHEN pickup > before + INTERVAL 120 MINUTE THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY courier_id ORDER BY pickup, done ROWS UNBOUNDED PRECEDING) AS shift FROM b) "
    "SELECT courier_id, min(pickup) AS shift_start, max(done) AS shift_end, count(*) AS orders, "
    "sum(greatest(epoch(done) - epoch(greatest(pickup, coalesce(before, pickup))), 0)) / 60 AS busy_min FROM s GROUP BY courier_id, shift"
)

FILL_MISSING_CITIES_SQL = (
    f"WITH {RAW_CTE}, c AS (SELECT order_id, nullif(trim(city, ' '), '') AS city, "
    f"{_degrees('restaurant_lat', 90)} AS a, {_degrees('restaurant_lon', 180)} AS o "
    f"FROM raw WHERE {_COMPLETE} AND {_TIMES_OK} AND {_DURATION} > 0), "
    "r AS (SELECT order_id, city, CASE WHEN NOT (a = 0 AND o = 0) THEN a END AS a, CASE WHEN NOT (a = 0 AND o = 0) THEN o END AS o FROM c), "
    "v AS (SELECT a, o, city, count(*) AS n FROM r WHERE a IS NOT NULL AND city IS NOT NULL GROUP BY ALL), "
    "p AS (SELECT a, o, city FROM v QUALIFY row_number() OVER (PARTITION BY a, o ORDER BY n DESC, city) = 1), "
    "q AS (SELECT DISTINCT a, o FROM r WHERE city IS NULL AND a IS NOT NULL), "
    "m AS (SELECT q.a, q.o, p.city, sin(radians(p.a - q.a) / 2) ^ 2 + cos(radians(p.a)) * cos(radians(q.a)) * sin(radians(p.o - q.o) / 2) ^ 2 AS h FROM q, p), "
    "b AS (SELECT a, o, arg_min(city, h) AS city, 2 * 6371 * asin(sqrt(least(min(h), 1))) AS km FROM m GROUP BY a, o) "
    "SELECT order_id, coalesce(r.city, b.city) AS city, CASE WHEN r.city IS NULL THEN km END AS city_km "
    "FROM r LEFT JOIN b ON r.a = b.a AND r.o = b.o"
)

BATCH_REPORT_SQL: dict[str, str] = {
    "courier_shifts": COURIER_SHIFTS_SQL,
    "fill_missing_cities": FILL_MISSING_CITIES_SQL,
    "courier_vs_conditions": COURIER_VS_CONDITIONS_SQL,
    "duration_by_distance": DURATION_BY_DISTANCE_SQL,
    "courier_trend_by_week": COURIER_TREND_BY_WEEK_SQL,
    "pickup_delay_by_traffic": PICKUP_DELAY_BY_TRAFFIC_SQL,
    "duration_by_hour_of_day": DURATION_BY_HOUR_OF_DAY_SQL,
    "read_raw_orders": READ_RAW_ORDERS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "rejected_orders": REJECTED_ORDERS_SQL,
    "order_id_duplicates": ORDER_ID_DUPLICATES_SQL,
    "category_domain_check": CATEGORY_DOMAIN_CHECK_SQL,
    "clean_delivery_orders": CLEAN_DELIVERY_ORDERS_SQL,
    "prepared_orders": PREPARED_ORDERS_SQL,
    "duration_by_factor": DURATION_BY_FACTOR_SQL,
    "duration_by_order_type": DURATION_BY_ORDER_TYPE_SQL,
    "duration_by_vehicle": DURATION_BY_VEHICLE_SQL,
    "duration_by_traffic": DURATION_BY_TRAFFIC_SQL,
    "duration_by_festival": DURATION_BY_FESTIVAL_SQL,
    "duration_by_weather_traffic": DURATION_BY_WEATHER_TRAFFIC_SQL,
    "duration_by_order_date": DURATION_BY_ORDER_DATE_SQL,
    "worst_conditions": WORST_CONDITIONS_SQL,
    "factor_spread_ranking": FACTOR_SPREAD_RANKING_SQL,
    "courier_scorecard": COURIER_SCORECARD_SQL,
    "top_couriers": TOP_COURIERS_SQL,
    "bottom_couriers": BOTTOM_COURIERS_SQL,
    "busiest_couriers": BUSIEST_COURIERS_SQL,
    "courier_cohort_gap": COURIER_COHORT_GAP_SQL,
    "rating_speed_correlation": RATING_SPEED_CORRELATION_SQL,
    "festival_gap": FESTIVAL_GAP_SQL,
    "duration_distribution_exact": DURATION_DISTRIBUTION_EXACT_SQL,
    "slow_tail_orders": SLOW_TAIL_ORDERS_SQL,
    "bottleneck_conditions": BOTTLENECK_CONDITIONS_SQL,
    "top_bottlenecks": TOP_BOTTLENECKS_SQL,
    "bottleneck_rates": BOTTLENECK_RATES_SQL,
}
