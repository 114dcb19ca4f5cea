"""Column names, declared schemas, missing-value tokens and category domains.

Operators use the canonical snake_case names. The source names of the order
export and of the order event JSON appear only here, in readers, writers and
in the event codec.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical columns of the raw order export, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "order_id",
    "courier_id",
    "courier_age",
    "rating",
    "restaurant_lat",
    "restaurant_lon",
    "drop_lat",
    "drop_lon",
    "order_date",
    "time_ordered",
    "time_picked",
    "weather",
    "traffic",
    "vehicle_condition",
    "order_type",
    "vehicle",
    "multiple_deliveries",
    "festival",
    "city",
    "time_taken",
)

# Source header name -> canonical name, for exports that still carry the
# original headers. Headers already in canonical form map to themselves.
SOURCE_TO_CANONICAL: dict[str, str] = {
    "ID": "order_id",
    "Delivery_person_ID": "courier_id",
    "Delivery_person_Age": "courier_age",
    "Delivery_person_Ratings": "rating",
    "Restaurant_latitude": "restaurant_lat",
    "Restaurant_longitude": "restaurant_lon",
    "Delivery_location_latitude": "drop_lat",
    "Delivery_location_longitude": "drop_lon",
    "Order_Date": "order_date",
    "Time_Orderd": "time_ordered",
    "Time_Order_picked": "time_picked",
    "Weather_conditions": "weather",
    "Road_traffic_density": "traffic",
    "Vehicle_condition": "vehicle_condition",
    "Type_of_order": "order_type",
    "Type_of_vehicle": "vehicle",
    "multiple_deliveries": "multiple_deliveries",
    "Festival": "festival",
    "City": "city",
    "Time_taken (min)": "time_taken",
}

# The twelve columns a clean order must have, in clean-table order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "courier_id",
    "rating",
    "order_date",
    "time_ordered",
    "time_picked",
    "weather",
    "traffic",
    "order_type",
    "vehicle",
    "festival",
    "time_taken",
)

# Optional columns carried through cleaning but never part of the null check.
OPTIONAL_COLUMNS: tuple[str, ...] = ("city",)

CLEAN_COLUMNS: tuple[str, ...] = REQUIRED_COLUMNS + OPTIONAL_COLUMNS

# Text values that mean "missing" in the raw export: the default NA strings of
# a common CSV reader. They match exactly: case-sensitive and untrimmed.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Documented value domains of the category columns.
CATEGORY_DOMAINS: dict[str, tuple[str, ...]] = {
    "weather": ("Fog", "Stormy", "Sandstorms", "Windy", "Cloudy", "Sunny"),
    "traffic": ("Jam", "High", "Medium", "Low"),
    "order_type": ("Snack", "Meal", "Drinks", "Buffet"),
    "vehicle": ("motorcycle", "scooter", "electric_scooter"),
    "festival": ("Yes", "No"),
}

# Category columns trimmed of spaces before reporting.
REPORT_DIMENSIONS: tuple[str, ...] = (
    "weather",
    "traffic",
    "vehicle",
    "order_type",
    "city",
    "festival",
)

# Factors of the key-factor report. Order type is deliberately not a factor.
FACTORS: tuple[str, ...] = ("weather", "traffic", "vehicle", "city", "festival")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("courier_id", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("time_ordered", T.StringType(), True),
        T.StructField("time_picked", T.StringType(), True),
        T.StructField("weather", T.StringType(), True),
        T.StructField("traffic", T.StringType(), True),
        T.StructField("order_type", T.StringType(), True),
        T.StructField("vehicle", T.StringType(), True),
        T.StructField("festival", T.StringType(), True),
        T.StructField("time_taken", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

# Order event JSON field names, in the order the encoder writes them, paired
# with the clean-order column each one carries.
EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("ID", "order_id"),
    ("Delivery_person_ID", "courier_id"),
    ("Delivery_person_Ratings", "rating"),
    ("Order_Date", "order_date"),
    ("Time_Orderd", "time_ordered"),
    ("Time_Order_picked", "time_picked"),
    ("Weather_conditions", "weather"),
    ("Road_traffic_density", "traffic"),
    ("Type_of_order", "order_type"),
    ("Type_of_vehicle", "vehicle"),
    ("Festival", "festival"),
    ("City", "city"),
    ("Time_taken (min)", "time_taken"),
)

# Fields the monitor decodes from each event, as (JSON field, column name).
DECODED_EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("Delivery_person_ID", "courier_id"),
    ("Delivery_person_Ratings", "rating"),
    ("Weather_conditions", "weather"),
    ("Road_traffic_density", "traffic"),
    ("Type_of_vehicle", "vehicle"),
    ("Type_of_order", "order_type"),
    ("Festival", "festival"),
    ("City", "city"),
    ("Time_taken (min)", "time_taken"),
    ("event_timestamp", "event_timestamp"),
)

# Columns of a message as a Kafka-compatible source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

WEATHER_ROW = T.StructType(
    [
        T.StructField("Weather_conditions", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("avg_delivery_min", T.DoubleType(), True),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("updated_at", T.StringType(), True),
        T.StructField("rows", T.ArrayType(WEATHER_ROW, True), True),
        T.StructField("orders_per_minute", T.LongType(), True),
        T.StructField("current_avg_delivery_min", T.DoubleType(), True),
        T.StructField("total_orders_this_batch", T.LongType(), True),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("updated_at", T.StringType(), True),
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("orders_per_min", T.LongType(), True),
        T.StructField("avg_delivery_min", T.DoubleType(), True),
        T.StructField("weather_totals", T.MapType(T.StringType(), T.LongType(), True), True),
    ]
)
