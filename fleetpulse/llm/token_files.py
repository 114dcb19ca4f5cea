"""Token ids of documents as Parquet files made for selective reads.

One row per document in ascending id order. The ids are a list column in
dictionary encoding, which packs each id into as many bits as the vocabulary
needs; ids of documents and counts are delta encoded. Small pages with an index
and bounded row groups let a reader fetch the counts alone, or the tokens of a
few documents, without the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.tokens import encoded_batches, list_array

ROW_GROUP_BYTES = 32 << 20
ROWS_PER_PAGE = 2000
_PLACE_BITS = 33  # monotonically_increasing_id: the partition's number above, the row's place below


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to the new folder ``path``.

    Each document's ids are followed by ``end_id``; a null or empty text has only
    that. Rows are ordered by document id, null ids first; repeated ids stay.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [rows.schema["doc_id"], T.StructField("n_tokens", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType()))]
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in encoded_batches(batches, tokenizer, end_id):
            counts = pa.array(np.array([len(x) // 4 for x in ids], np.int32))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), counts, list_array(ids)], schema.names)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(encode, schema).withColumn("place", F.monotonically_increasing_id())
    options = {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#n_tokens": "false",
        "parquet.enable.dictionary#place": "false",
    }
    tokens.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``place`` (ascending in document order)."""
    return spark.read.parquet(path)


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``: how many ids all documents before this one have.

    Each file's total is carried to the files after it, so no task orders more
    than one file's rows.
    """
    rows = tokens.withColumn("_file", F.shiftright("place", _PLACE_BITS))
    totals = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_total"))
    earlier_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_file", F.coalesce(F.sum("_total").over(earlier_files), F.lit(0)).alias("_carried"))
    earlier_rows = Window.partitionBy("_file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(earlier_rows), F.lit(0))
    return rows.join(carried, "_file").withColumn("start", F.col("_carried") + inside).drop("_file", "_carried")
