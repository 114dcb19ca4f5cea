"""Cleaning of the raw order export, and the profiles and audits that go with it.

Every operator is a narrow ``DataFrame -> DataFrame`` transform or a single
aggregation with map-side partial aggregation; none of them shuffles order
rows more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import finite_number, is_clock_time, normalized_clock
from fleetpulse.schema import (
    CATEGORY_DOMAINS,
    CLEAN_COLUMNS,
    OPTIONAL_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
)

DATE_PATTERN = "d-M-yyyy"


def select_order_columns(df: DataFrame, extra: Sequence[str] = OPTIONAL_COLUMNS) -> DataFrame:
    """Keep the twelve required columns in clean order, then ``extra``.

    A missing required column is an analysis error; a missing extra column is
    added as null so downstream reports can skip it.
    """
    present = set(df.columns)
    extras = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in extra]
    return df.select(*[F.col(c) for c in REQUIRED_COLUMNS], *extras)


def is_complete() -> Column:
    """True iff none of the required columns is null."""
    check = F.lit(True)
    for c in REQUIRED_COLUMNS:
        check = check & F.col(c).isNotNull()
    return check


def has_valid_times() -> Column:
    """True iff both clock columns are H:M times of a real hour and minute."""
    return is_clock_time(F.col("time_ordered")) & is_clock_time(F.col("time_picked"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any required column; optional columns may be null."""
    return df.na.drop(how="any", subset=list(REQUIRED_COLUMNS))


def filter_valid_times(df: DataFrame) -> DataFrame:
    """Keep rows whose order and pickup times are both valid H:M clock times."""
    return df.where(has_valid_times())


def normalize_times(df: DataFrame) -> DataFrame:
    """Rewrite both clock columns as HH:mm:ss."""
    return df.withColumns(
        {
            "time_ordered": normalized_clock(F.col("time_ordered")),
            "time_picked": normalized_clock(F.col("time_picked")),
        }
    )


def order_day(text: Column) -> Column:
    """The date that day-month-year text names; null if it has another shape or is no real date."""
    shaped = F.coalesce(text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"), F.lit(False))
    return F.when(shaped, F.try_to_date(text, DATE_PATTERN))


def invalid_dates() -> Column:
    """Aggregate: rows that cleaning keeps although their order date is no date."""
    complete = F.lit(True)
    for column in REQUIRED_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    return F.count_if(complete & has_valid_times() & order_day(F.col("order_date")).isNull())


def parse_order_date(df: DataFrame, strict: bool = True) -> DataFrame:
    """Parse day-month-year text (one- or two-digit day and month) into a date.

    ``strict=True`` fails the job on any text that is not a real date, so a
    bad date never slips silently into the clean table; ``strict=False`` drops
    such rows instead.
    """
    parsed = order_day(F.col("order_date"))
    if strict:
        # The error branch is reached only when the parse gave null for text.
        failure = F.when(
            F.col("order_date").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid order_date: "), F.col("order_date"))),
        ).cast("date")
        return df.withColumn("order_date", F.coalesce(parsed, failure))
    return df.withColumn("order_date", parsed).where(F.col("order_date").isNotNull())


def parse_rating(df: DataFrame, strict: bool = False) -> DataFrame:
    """Rating text as a double, with no range check.

    Text that is not a finite number becomes null; ``strict=True`` uses the plain
    cast instead, which fails on such text under ANSI mode.
    """
    rating = F.col("rating")
    return df.withColumn("rating", rating.cast("double") if strict else finite_number(rating))


def clean_orders(
    raw: DataFrame, extra: Sequence[str] = OPTIONAL_COLUMNS, strict: bool = True
) -> DataFrame:
    """The cleaning job on a token-nulled raw table: one narrow stage, no shuffle.

    Keeps rows with all required columns present and two valid clock times,
    normalises the times to HH:mm:ss, parses the order date and the rating.
    All other text is kept exactly as given, untrimmed.
    """
    return (
        select_order_columns(raw, extra)
        .transform(drop_incomplete)
        .transform(filter_valid_times)
        .transform(normalize_times)
        .transform(lambda d: parse_order_date(d, strict))
        .transform(parse_rating)
        .select(*CLEAN_COLUMNS, *[c for c in extra if c not in CLEAN_COLUMNS])
    )


def null_profile(raw: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Null count per column before any row is dropped: ``(column_name, nulls)``.

    One aggregation pass computes every count; the unpivot then works on a
    single row.
    """
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long")
    )


def cleaning_funnel(raw: DataFrame, valid_duration: Column) -> DataFrame:
    """Rows left after each stage, ``(stage, n_rows)``, in one pass over the raw rows.

    ``valid_duration`` is the preparation rule evaluated on the raw row, so the
    funnel counts what the batch reports will use without running the jobs.
    """
    complete = is_complete()
    timed = complete & has_valid_times()
    usable = timed & F.coalesce(valid_duration, F.lit(False))
    stages = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("complete"),
        F.count_if(timed).alias("valid_times"),
        F.count_if(usable).alias("valid_duration"),
    )
    return stages.unpivot([], ["raw", "complete", "valid_times", "valid_duration"], "stage", "n_rows")


def rejection_reason(valid_duration: Column) -> Column:
    """The first rule a raw row fails, or null when the reports keep it."""
    return (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(~has_valid_times(), F.lit("bad_time"))
        .when(~F.coalesce(valid_duration, F.lit(False)), F.lit("bad_duration"))
    )


def rejected_orders(raw: DataFrame, valid_duration: Column) -> DataFrame:
    """Every raw row cleaning or preparation drops, with the first rule it fails."""
    return (
        raw.select("order_id", rejection_reason(valid_duration).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, with null distinct from every text, as 32 bytes.

    Two rows get the same digest exactly when all their values are equal
    (two nulls being equal), short of a SHA-256 collision.
    """
    encoded = F.to_json(F.array(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(encoded, 256))


def order_id_duplicates(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Order ids found on more than one row: copies and distinct versions.

    Rows are reduced to ``(order_id, digest of the whole row)`` before any
    shuffle, so the exchange carries an id and 32 bytes per distinct row
    instead of twenty text columns. Identical rows collapse map-side, and the
    second aggregation on ``order_id`` is partial too, so a hot id or a mass
    of exact copies shrinks inside each task.
    """
    versions = raw.select("order_id", row_digest(columns).alias("_row")).groupBy("order_id", "_row").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("order_id")
        .agg(F.sum("copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def category_domain_check(raw: DataFrame) -> DataFrame:
    """Category values outside their documented domains, with how many rows hold each.

    Compares exact text, so case, spaces and other Unicode count. The five
    columns are unpivoted and filtered before the shuffle, so only offending
    values move, already partially counted.
    """
    names = list(CATEGORY_DOMAINS)
    outside = F.lit(False)
    long_form = raw.select(*names).unpivot([], names, "column_name", "value")
    for column, domain in CATEGORY_DOMAINS.items():
        outside = outside | ((F.col("column_name") == column) & ~F.col("value").isin(list(domain)))
    return (
        long_form.where(F.col("value").isNotNull() & outside)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
