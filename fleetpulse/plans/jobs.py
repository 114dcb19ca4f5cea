"""Jobs that write: cleaning, the batch reports, publishing and quarantine.

The query functions in ``batch`` and ``live`` return lazy results; the jobs
here run them into tables and folders. Paths are arguments; the
``(spark, data_dir)`` wrappers write under a fresh folder of the session's
shared work root.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import duration_minutes
from fleetpulse.operators import cleaning, reports
from fleetpulse.operators.events import encode_clean_orders, undecodable_messages
from fleetpulse.operators.prepare import positive_duration, prepare_orders
from fleetpulse.operators.refresh import replace_orders
from fleetpulse.plans import tables
from fleetpulse.schema import REQUIRED_COLUMNS
from fleetpulse.session import fresh_run_dir
from fleetpulse.sources.topic import DEFAULT_TOPIC, publish_events
from fleetpulse.sources.orders import (
    read_clean_orders,
    read_raw_orders,
    write_clean_orders,
    write_reports,
    write_table,
)

# Report folders of the seven batch questions. Key-factor folders carry the
# lower-cased source column name of each factor.
FACTOR_FOLDERS: dict[str, str] = {
    "weather": "b1_weather_conditions",
    "traffic": "b1_road_traffic_density",
    "vehicle": "b1_type_of_vehicle",
    "city": "b1_city",
    "festival": "b1_festival",
}


def run_cleaning_job(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    rejected_path: str | None = None,
    clean_format: str = "parquet",
) -> DataFrame:
    """Clean the raw export into the clean table; return the null profile.

    The null profile is computed before any row is dropped. An invalid order
    date on a kept row fails the job before it writes anything. Rows
    the reports cannot use are written apart when ``rejected_path`` is given.
    """
    raw = read_raw_orders(spark, raw_path)
    # One pass over the raw rows, before anything is dropped or written.
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS]
    *counts, bad_dates = raw.agg(*nulls, cleaning.invalid_dates()).first()
    if bad_dates:
        raise ValueError(f"{bad_dates} rows have an invalid order_date; nothing was written")
    profile_rows = list(zip(REQUIRED_COLUMNS, counts, strict=True))
    write_clean_orders(cleaning.clean_orders(raw), clean_path, clean_format)
    if rejected_path:
        valid = positive_duration(duration_minutes(F.col("time_taken")))
        write_table(cleaning.rejected_orders(raw, valid), rejected_path, "parquet")
    return spark.createDataFrame(profile_rows, "column_name string, nulls long")


def refresh_clean_table(spark: SparkSession, clean_path: str, arrived: DataFrame, clean_format: str = "parquet") -> None:
    """Replace the clean orders table by itself with ``arrived`` orders in place of all rows of their ids.

    The earlier table stays readable, and in place if the run fails, until all new
    files are written.
    """
    write_clean_orders(replace_orders(read_clean_orders(spark, clean_path, clean_format), arrived), clean_path, clean_format)


def batch_reports(
    prepared: DataFrame, by_factor: DataFrame | None = None, scorecard: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Every report folder of the batch job, keyed by folder name.

    ``by_factor`` and ``scorecard`` may be passed in already computed (see
    ``run_batch_reports``); several folders are cut from each.
    """
    by_factor = by_factor if by_factor is not None else reports.duration_by_factor(prepared)
    scorecard = scorecard if scorecard is not None else reports.courier_scorecard(prepared)
    out: dict[str, DataFrame] = {}
    for factor, folder in FACTOR_FOLDERS.items():
        if factor in prepared.columns:
            out[folder] = (
                by_factor.where(F.col("factor") == factor)
                .select(F.col("level").alias(factor), "avg_min", "orders")
                .orderBy(F.col("avg_min").desc(), F.col(factor).asc_nulls_first())
            )
    slow = reports.slow_tail_orders(prepared)
    out.update(
        {
            "b2_top_riders": reports.top_couriers(scorecard),
            "b2_bottom_riders": reports.bottom_couriers(scorecard),
            "b3_by_order": reports.duration_by_order_type(prepared),
            "b3_by_vehicle": reports.duration_by_vehicle(prepared),
            "b4_by_traffic": reports.duration_by_traffic(prepared),
            "b5_festival": reports.duration_by_festival(prepared),
            "b6_weather_traffic_combo": reports.duration_by_weather_traffic(prepared),
            "b7_distribution": reports.duration_distribution(prepared),
            "b7_bottleneck": reports.bottleneck_conditions(slow),
        }
    )
    return out


def run_batch_reports(
    spark: SparkSession,
    clean_path: str,
    output_root: str,
    work_dir: str,
    clean_format: str | None = None,
    report_format: str = "csv",
) -> list[str]:
    """Prepare the clean orders once and write every report folder.

    Prepared orders are written to ``work_dir`` as Parquet first: every report
    then scans only the columns it needs from that table instead of re-reading
    and re-parsing the clean text, and the reports' lineage starts there. The
    key-factor summary and the courier scorecard, each cut into several
    folders, are written there once too. Report folders are headed CSV by
    default; ``report_format="parquet"`` keeps their types.
    """
    work = work_dir.rstrip("/")
    prepare_orders(read_clean_orders(spark, clean_path, clean_format)).write.mode("overwrite").parquet(
        f"{work}/prepared"
    )
    prepared = spark.read.parquet(f"{work}/prepared")
    reports.duration_by_factor(prepared).write.mode("overwrite").parquet(f"{work}/by_factor")
    reports.courier_scorecard(prepared).write.mode("overwrite").parquet(f"{work}/scorecard")
    folders = batch_reports(prepared, read_factor_levels(spark, work), spark.read.parquet(f"{work}/scorecard"))
    return write_reports(folders, output_root, report_format)


def read_factor_levels(spark: SparkSession, work_dir: str) -> DataFrame:
    """The key-factor summary that ``run_batch_reports`` wrote to ``work_dir``."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/by_factor")


def delivery_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and batch jobs end to end; list the report folders written.

    Returns ``(report, rows)``: each folder written and its row count, read
    back from the written files.
    """
    run = fresh_run_dir(spark, "batch-reports")
    clean_path = f"{run}/clean_orders"
    run_cleaning_job(spark, tables.table_path(data_dir, tables.RAW_ORDERS), clean_path, f"{run}/rejected_orders")
    written = run_batch_reports(spark, clean_path, f"{run}/reports", run, "parquet")
    counted = [
        spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(path.rsplit("/", 1)[-1]).alias("report"), "rows"
        )
        for path in written
    ]
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result.orderBy("report")


def publish_clean_orders(
    spark: SparkSession,
    clean_path: str,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    target: str | None = None,
    topic: str = DEFAULT_TOPIC,
    clean_format: str | None = None,
) -> None:
    """Publish every clean order as a keyed JSON event to the order topic."""
    publish_events(encode_clean_orders(read_clean_orders(spark, clean_path, clean_format)), fmt, options, target, topic)


def quarantine_undecodable(spark: SparkSession, messages: DataFrame, target: str) -> None:
    """Write the messages the monitor cannot count, with the reason, apart from its output."""
    undecodable_messages(messages).write.mode("overwrite").parquet(target)
