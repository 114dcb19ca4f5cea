"""Readers and writers of order tables: the raw export, the clean table, reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import missing_to_null
from fleetpulse.schema import CLEAN_SCHEMA, RAW_COLUMNS, REQUIRED_COLUMNS, SOURCE_TO_CANONICAL


_CONTENT = "content"  # partition column of the clean table


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names and map source headers to canonical names."""
    renames = {}
    for name in df.columns:
        stripped = name.strip()
        target = SOURCE_TO_CANONICAL.get(stripped, stripped)
        if target != name:
            renames[name] = target
    return df.withColumnsRenamed(renames) if renames else df


def read_raw_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw order export as given: 20 string columns bound by header name.

    CSV is read with a header and no type inference; Parquet columns are
    bound by name as well. A missing required column is an error; any other
    absent column reads as null.
    """
    kind = _format_of(path, fmt)
    if kind == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = spark.read.format(kind).load(path)
    df = normalize_headers(df)
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"raw order export {path} lacks required columns: {', '.join(missing)}")
    return df.select(
        [
            (F.col(c) if c in present else F.lit(None)).cast("string").alias(c)
            for c in RAW_COLUMNS
        ]
    )


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Every value equal to a missing-value token becomes null; all else is kept."""
    return df.select([missing_to_null(F.col(c)).alias(c) for c in df.columns])


def read_raw_orders(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw order export with every missing-value token turned into null."""
    return null_missing_tokens(read_raw_table(spark, path, fmt))


def read_clean_orders(spark: SparkSession, path: str, fmt: str | None = None, infer: bool = False) -> DataFrame:
    """The clean orders table with its declared types.

    ``infer=True`` lets the CSV reader infer types instead (an extra pass, and
    clock times may come back as timestamps); the declared schema is the default.
    """
    kind = _format_of(path, fmt)
    if kind == "csv" and infer:
        return normalize_headers(
            spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)
        )
    if kind == "csv":
        df = spark.read.option("header", True).option("escape", '"').csv(path)  # text, bound by name below
    else:
        df = spark.read.format(kind).load(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


def write_clean_orders(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the clean orders table, all at once.

    The table is one partition folder that Spark replaces only when all new files
    are written, so a run that fails on the way leaves the earlier table in place.
    CSV output keeps text exactly: no trimming, quotes escaped by doubling,
    ISO dates. Parquet is the default because later scans prune columns.
    """
    whole, before = df.withColumn(_CONTENT, F.lit("orders")), _files(df, path, fmt)
    writer = whole.write.mode("overwrite").partitionBy(_CONTENT).option("partitionOverwriteMode", "dynamic")
    _save_clean_orders(writer, path, fmt)
    if _files(df, path, fmt) == before:  # without rows no partition was replaced
        _save_clean_orders(df.limit(0).write.mode("overwrite"), f"{path.rstrip('/')}/{_CONTENT}=orders", fmt)


def _files(df: DataFrame, path: str, fmt: str) -> set[str]:
    """The files of a table with the columns of ``df``; every write gives its files new names."""
    try:
        return set(df.sparkSession.read.schema(df.schema).format(fmt).load(path).inputFiles())
    except AnalysisException:  # no table yet
        return set()


def _save_clean_orders(writer: DataFrameWriter, path: str, fmt: str) -> None:
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
    else:
        writer.format(fmt).save(path)


def write_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Overwrite one report folder; CSV with a header by default."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        writer.options(**exact).csv(path)
    else:
        writer.format(fmt).save(path)


def write_reports(reports: Mapping[str, DataFrame], root: str, fmt: str = "csv") -> list[str]:
    """Overwrite one folder per report under ``root``; returns the folders written."""
    written = []
    for name, report in reports.items():
        target = f"{root.rstrip('/')}/{name}"
        write_table(report, target, fmt)
        written.append(target)
    return written
