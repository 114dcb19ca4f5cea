"""String parsing expressions: missing tokens, clock times, durations, instants."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fleetpulse.schema import MISSING_TOKENS

# Hour and minute of one or two digits each, nothing else around them, and a
# real time of day: hour 0-23, minute 0-59.
# "\z" is the very end of the text: "$" would also match before a final line break.
_VALID_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"

# Every "(min)" marker and the white space right after it.
_MINUTES_MARKER = r"\(min\)\s*"

# Letters of values that a cast to double accepts but that are no plain number:
# NaN, Infinity, 24d, 24f and hexadecimal. Only an exponent has a letter.
_NO_PLAIN_NUMBER = "[A-DF-Za-df-z]"


def missing_to_null(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null where the text equals a missing-value token exactly, else the text."""
    return F.when(~c.isin(list(tokens)), c)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; other white space stays."""
    return F.trim(c)


def is_clock_time(c: Column) -> Column:
    """True iff the text is H:M with one or two digits each, hour 0-23, minute 0-59.

    One regular expression decides it; null input gives false, so the result
    can be used directly as a filter.
    """
    return F.coalesce(c.rlike(_VALID_CLOCK), F.lit(False))


def normalized_clock(c: Column) -> Column:
    """Rewrite a valid H:M clock time as HH:mm:ss (``9:5`` gives ``09:05:00``)."""
    hour = F.lpad(F.substring_index(c, ":", 1), 2, "0")
    minute = F.lpad(F.substring_index(c, ":", -1), 2, "0")
    return F.concat(hour, F.lit(":"), minute, F.lit(":00"))


def minute_of_day(c: Column) -> Column:
    """Minutes since midnight of a normalised HH:mm:ss clock time."""
    return F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")


def finite_number(c: Column) -> Column:
    """The text as a double; null unless it is a plain decimal number of finite size."""
    number = c.try_cast("double")
    return F.when(~c.rlike(_NO_PLAIN_NUMBER) & (F.abs(number) < float("inf")), number)


def duration_minutes(c: Column, strict: bool = False) -> Column:
    """Delivery minutes from text such as ``24``, ``(min) 24`` or ``24 (min)``.

    Every ``(min)`` and the white space after it is removed, surrounding white
    space is ignored, and the rest is read as a number. With ``strict=False``
    text that is not a finite number gives null; ``strict=True`` keeps the
    plain cast, which fails on bad text under ANSI mode.
    """
    text = F.regexp_replace(F.regexp_replace(c, _MINUTES_MARKER, ""), r"^\s+|\s+$", "")
    return text.cast("double") if strict else finite_number(text)


def one_json_object(text: Column, schema: str | StructType, options: dict[str, str] | None = None) -> Column:
    """The text parsed as exactly one JSON object; null for anything else.

    A JSON parser stops at the end of the first object and ignores what follows.
    Inside a wrapper the text has to end where its object ends, so trailing text,
    a second object, an array and single-quoted text are all refused.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    wrapper = StructType([StructField("object", schema), StructField("end", IntegerType())])
    parsed = F.from_json(
        F.concat(F.lit('{"object":'), text, F.lit(',"end":1}')), wrapper, {"allowSingleQuotes": "false"} | (options or {})
    )
    is_object = F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))
    return F.when(is_object & (parsed["end"] == 1), parsed["object"])


def utc_seconds_timestamp(c: Column) -> Column:
    """Instant from zone-less ``yyyy-MM-ddTHH:mm:ss`` text read as UTC; null if unreadable.

    The zone is appended explicitly so the result does not depend on the
    session time zone.
    """
    shaped = F.coalesce(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"), F.lit(False))
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(shaped, parsed)
