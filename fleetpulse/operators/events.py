"""The order event codec: clean orders to keyed JSON messages and back.

Encoding and decoding are column expressions (``to_json``/``from_json``), so
they run vectorised inside the scan stage on the executors, for a static
table and for a stream alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import duration_minutes, one_json_object, strip_spaces
from fleetpulse.schema import DECODED_EVENT_FIELDS, EVENT_FIELDS

# White space a general-purpose string strip removes: ASCII white space, the
# information separators 0x1C-0x1F, and the Unicode space characters.
_WHITE = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

DECODE_SCHEMA = T.StructType([T.StructField(src, T.StringType(), True) for src, _ in DECODED_EVENT_FIELDS])


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, Unicode spaces included."""
    return F.regexp_replace(c, rf"^{_WHITE}+|{_WHITE}+$", "")


def normalize_event_values(clean: DataFrame) -> DataFrame:
    """Event field values: rating rounded to 2 places and kept a number; dates as
    yyyy-MM-dd; every other value stripped text; missing values stay null."""
    values = []
    for field, column in EVENT_FIELDS:
        c = F.col(column)
        if column == "rating":
            v = F.round(c.cast("double"), 2)
        elif column == "order_date":
            v = F.date_format(c, "yyyy-MM-dd")
        else:
            v = strip_white(c.cast("string"))
        values.append(v.alias(field))
    return clean.select(F.col("order_id").alias("_order_id"), *values)


def stamp_events(events: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``event_timestamp``: the UTC send time as yyyy-MM-ddTHH:mm:ss.

    ``at`` defaults to the query's current time; pass a literal to make a run
    repeatable.
    """
    instant = at if at is not None else F.current_timestamp()
    # Shift the instant so that formatting in the session zone shows UTC wall time.
    utc_wall = F.to_utc_timestamp(instant, F.current_timezone())
    return events.withColumn("event_timestamp", F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss"))


def key_events(events: DataFrame) -> DataFrame:
    """Message key: the stripped courier id, null when it is null or empty."""
    return events.withColumn("key", F.nullif(F.col("Delivery_person_ID"), F.lit("")))


def encode_events(events: DataFrame) -> DataFrame:
    """``(order_id, key, value)``: one JSON object per event, nulls written out."""
    fields = [F.col(f"`{name}`") for name, _ in EVENT_FIELDS] + [F.col("event_timestamp")]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(F.col("_order_id").alias("order_id"), "key", value.alias("value"))


def encode_clean_orders(clean: DataFrame, at: Column | None = None) -> DataFrame:
    """Clean orders as keyed JSON order events, one per row, repeats included."""
    return encode_events(key_events(stamp_events(normalize_event_values(clean), at)))


def decoded_struct(value: Column) -> Column:
    """The event fields of a message value; all null unless it is one UTF-8 JSON object."""
    return F.when(F.is_valid_utf8(value), one_json_object(value.cast("string"), DECODE_SCHEMA))


def known(parsed: Column, derive: Callable[[Column], Column]) -> Column:
    """Generator: what ``derive`` makes of a parsed value, and no row where that is null.

    A filter on the derived column would repeat the parse below it, as would every
    further use of it; here each value is parsed once.
    """
    return F.explode(F.filter(F.transform(F.array(parsed), derive), lambda x: x.isNotNull()))


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Message bytes to the ten event strings; numbers come back as their text.

    The value is parsed once into a struct column and then expanded; the
    optimiser keeps the two projections apart rather than repeat the parse
    for every field.
    """
    parsed = messages.select(*keep, decoded_struct(F.col("value")).alias("_event"))
    return parsed.select(
        *keep, *[F.col("_event").getField(src).alias(name) for src, name in DECODED_EVENT_FIELDS]
    )


def monitor_events(decoded: DataFrame) -> DataFrame:
    """Decoded events as the live monitor counts them.

    Weather loses U+0020 spaces at both ends; the duration is parsed like the
    batch one. Events without a readable duration are dropped, but zero and
    negative durations stay.
    """
    return decoded.withColumns(
        {
            "weather": strip_spaces(F.col("weather")),
            "delivery_time_min": duration_minutes(F.col("time_taken")),
        }
    ).where(F.col("delivery_time_min").isNotNull())


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot count in the monitor: ``(partition, offset, reason)``.

    ``malformed`` when the value is missing or not one JSON object, else
    ``no_duration`` when the duration is missing or unreadable.
    """

    def reason(event: Column) -> Column:
        duration = duration_minutes(event["Time_taken (min)"])
        return F.when(event.isNull(), F.lit("malformed")).when(duration.isNull(), F.lit("no_duration"))

    return messages.select("partition", "offset", known(decoded_struct(F.col("value")), reason).alias("reason"))
