"""The live monitor's files: the latest snapshot and the per-batch history.

The snapshot is one JSON document replaced after every micro-batch (two
alternating slots, so one complete snapshot is always readable). The
history keeps one folder per micro-batch id, each overwritten when its batch
runs again after a restart, so a replayed batch leaves exactly one entry.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import one_json_object
from fleetpulse.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA


def snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/latest_snapshot"


def history_path(root: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/history"
    return base if batch_id is None else f"{base}/batch={batch_id:012d}"


# Snapshots alternate between this many slots, so the previous one stays
# readable while the next is written.
SNAPSHOT_SLOTS = 2


def write_snapshot(snapshot: DataFrame, root: str, batch_id: int) -> None:
    """Replace the latest snapshot with this one-row frame.

    The snapshot of batch ``n`` goes to slot ``n mod 2``: while it is being
    written the other slot still holds the snapshot of batch ``n - 1``, so a
    reader always finds a complete snapshot, and a replayed batch rewrites
    its own slot.
    """
    target = f"{snapshot_path(root)}/slot={batch_id % SNAPSHOT_SLOTS}"
    snapshot.coalesce(1).write.mode("overwrite").json(target)


def append_history(entry: DataFrame, root: str, batch_id: int) -> None:
    """Write the history entry of one micro-batch; a replay of the batch replaces it."""
    entry.coalesce(1).write.mode("overwrite").json(history_path(root, batch_id))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot as one typed row; no rows when none was written yet."""
    try:
        slots = spark.read.schema(SNAPSHOT_SCHEMA).option("mode", "FAILFAST").json(f"{snapshot_path(root)}/*")
    except AnalysisException:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return slots.orderBy(F.col("batch_id").desc()).limit(1)


def write_snapshot_file(snapshot: DataFrame, path: str) -> None:
    """Keep a one-row snapshot as a single JSON document, indented for readers."""
    document = F.to_json(F.struct(*SNAPSHOT_SCHEMA.names), {"pretty": "true", "ignoreNullFields": "false"})
    snapshot.select(document).coalesce(1).write.mode("overwrite").text(path)


def read_snapshot_file(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot kept as one JSON document, on one line or indented; no rows when the file is absent.

    A file that holds anything but one JSON object fails the job.
    """
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    document = one_json_object(F.trim(F.col("value")), SNAPSHOT_SCHEMA, {"mode": "FAILFAST"})
    failure = F.raise_error(F.lit(f"not one JSON object: {path}")).cast(SNAPSHOT_SCHEMA)
    return files.select(F.coalesce(document, failure).alias("s")).select("s.*")


def history_compacted_path(root: str, upto: int | None = None) -> str:
    base = f"{root.rstrip('/')}/history_compacted"
    return base if upto is None else f"{base}/upto={upto}"


def _read_entries(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(HISTORY_SCHEMA).option("mode", "FAILFAST").json(path)
    except AnalysisException:
        return None


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All history entries written under ``root``; empty when there are none.

    Reads the newest compaction (if any) and the per-batch entries after it.
    A line that is not a history object fails the read.
    """
    entries = _read_entries(spark, f"{history_path(root)}/*")
    try:
        compacted = spark.read.parquet(history_compacted_path(root))
    except AnalysisException:
        compacted = None
    if compacted is None:
        return entries if entries is not None else spark.createDataFrame([], HISTORY_SCHEMA)
    newest = compacted.agg(F.max("upto")).scalar()
    base = compacted.where(F.col("upto") == newest).select(*HISTORY_SCHEMA.fieldNames())
    if entries is None:
        return base
    return base.unionByName(entries.where(F.col("batch_id") > newest))


def compact_history(spark: SparkSession, root: str, upto: int) -> str:
    """Gather every history entry up to batch ``upto`` into one table; returns its folder.

    Readers then skip the per-batch folders up to ``upto``; those folders are
    left for a retention policy to remove.
    """
    gathered = read_history(spark, root).where(F.col("batch_id") <= upto)
    target = history_compacted_path(root, upto)
    gathered.coalesce(1).write.mode("overwrite").parquet(target)
    return target


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """A history log held as ``(line_no, value)`` lines, parsed into typed entries.

    Blank lines are skipped; any other line must be one history JSON object,
    or the job fails. Replayed batch ids stay as written.
    """
    entry = one_json_object(F.col("value"), HISTORY_SCHEMA, {"mode": "FAILFAST"})
    non_blank = lines.where(F.regexp_replace(F.col("value"), r"\s", "") != "")
    failure = F.raise_error(F.concat(F.lit("history line is not a JSON object: "), F.col("line_no").cast("string")))
    checked = F.coalesce(entry, failure.cast(HISTORY_SCHEMA))
    return non_blank.select("line_no", checked.alias("e")).select(
        "line_no",
        "e.batch_id",
        "e.updated_at",
        "e.total_orders",
        "e.orders_per_min",
        "e.avg_delivery_min",
        "e.weather_totals",
    )


def read_history_log(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines history file (one entry appended per micro-batch) as typed entries.

    ``line_no`` follows the order of lines in the file (increasing, though not
    consecutive across splits), so a replayed batch's later line wins in the
    history views. Blank lines are skipped; any other line must be a history
    object or the read fails.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value")
    )
    return parse_history_lines(lines)
