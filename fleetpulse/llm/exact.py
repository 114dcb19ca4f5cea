"""Exact duplicates by sorting the texts themselves.

The texts are dealt to range partitions by sampled splitters, sorted there (on
disk where memory is short), and compared in full with their neighbours. Only
texts copied very often take another way, so that no partition has to hold one
group: they are counted before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import numbered

#: A text with more copies than this, and than this share of all rows, is counted before the shuffle.
HOT_COPIES = 1000
HOT_SHARE = 1e-4
#: Characters of a text that splitters hold; the digest orders texts that agree in them.
SPLITTER_CHARS = 48
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def collapsed(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when they are identical with white space collapsed; a null
    text equals an empty one. Adds ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` (true on exactly one row per group) and
    ``text_sha256`` of the collapsed text; columns of these names are replaced.
    Null ids sort last, so a null id stays only if its group has no other. Of
    rows that repeat the smallest id, one is kept. No rows give no rows.
    """
    names = [c for c in docs.columns if c not in ADDED]
    at = {c: f"in{i}" for i, c in enumerate(docs.columns)}
    return _marked(docs, id_col, text_col).select(*[F.col(at[c]).alias(c) for c in names], *ADDED)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_duplicates`` keeps, with the same columns."""
    kept = _marked(docs, id_col, text_col).where("kept")
    return kept.select(*[F.col(f"in{i}").alias(c) for i, c in enumerate(docs.columns)])


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns of ``docs`` by position (``in0``, ``in1``, ...) and the added ones."""
    text, key = (F.col(f"in{docs.columns.index(c)}") for c in (text_col, id_col))
    rows = numbered(docs).withColumn("norm", collapsed(text)).withColumn("id", key)
    rows = rows.withColumn("text_sha256", F.sha2("norm", 256))

    copies = rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("hot_size"), F.min("id").alias("hot_id"))
    limit = max(HOT_COPIES, int(docs.count() * HOT_SHARE))
    hot = copies.where(F.col("hot_size") > limit)  # at most 1 / HOT_SHARE rows, so it can be broadcast
    rows = rows.join(F.broadcast(hot), "text_sha256", "left")

    is_hot = F.col("hot_size").isNotNull()
    rows = rows.withColumn("head", F.substring("norm", 1, SPLITTER_CHARS)).withColumn(
        "slice", F.when(is_hot, F.pmod(F.xxhash64("id"), F.lit(4096))).otherwise(0)
    )
    group = Window.partitionBy("head", "text_sha256", "slice", "norm")
    compared = (
        rows.repartitionByRange("head", "text_sha256", "slice")
        .withColumn("place", F.row_number().over(group.orderBy(F.col("id").asc_nulls_last())))
        .withColumn("first_id", F.min("id").over(group))
        .withColumn("size", F.count(F.lit(1)).over(group))
        .withColumn("keep_id", F.when(is_hot, F.col("hot_id")).otherwise(F.col("first_id")))
    )
    return compared.withColumn("group_size", F.coalesce("hot_size", "size")).withColumn(
        "kept", (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    )
