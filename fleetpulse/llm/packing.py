"""Packing of documents into training sequences of a fixed number of tokens.

Only a document longer than a sequence is cut. The remaining pieces are placed
by the sum-of-squares rule: each goes where the squared counts of open
sequences per remaining gap become smallest, which keeps gaps of every size in
stock and so wastes little, whatever the lengths are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.storage import stored
from fleetpulse.llm.tokens import encoded_batches, list_array
from fleetpulse.llm.words import mix

CAPACITY = 2048
#: Pieces that one task places together; with so many, hardly any space stays free.
PIECES_PER_BLOCK = 150_000
_NEVER = 1 << 60


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Each document's token ids, cut into pieces of at most ``capacity``.

    The ids of the whole text are followed by ``end_id``; a null or empty text
    has only that. Returns the id, ``piece`` (from 0), ``start`` (the document's
    ids before the piece), ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit integers) and, unless ``with_ids`` is off,
    ``ids``. Ids of documents may be null or repeat.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType())]
        + [T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in encoded_batches(batches, tokenizer, end_id):
            counts = np.array([-(-len(x) // (4 * capacity)) for x in ids], np.int64)
            owner = np.repeat(np.arange(len(ids)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            parts = [ids[i][4 * capacity * p : 4 * capacity * (p + 1)] for i, p in zip(owner, piece, strict=True)]
            lengths = np.array([len(x) // 4 for x in parts], np.int64)
            checks = np.fromiter(map(zlib.crc32, parts), np.int64, len(parts))
            columns = [rows.column("id").take(pa.array(owner)), piece.astype(np.int32), piece * capacity, lengths, checks]
            columns += [list_array(parts)] * with_ids
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema.names)

    return rows.mapInArrow(cut, schema)


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, in the given order, by the sum-of-squares rule.

    The pieces of sequences that stay open at the end are then placed again,
    longest first, for as long as that saves a sequence.
    """
    sequence = np.zeros(len(lengths), np.int64)
    used, still_open = _round(lengths, range(len(lengths)), sequence, 0, capacity)
    while still_open:
        loose = np.flatnonzero(np.isin(sequence, still_open))
        again = sequence.copy()
        longest_first = loose[np.argsort(-lengths[loose], kind="stable")]
        end, now_open = _round(lengths, longest_first.tolist(), again, used, capacity)
        if end - used >= len(still_open):
            break
        sequence, used, still_open = again, end, now_open
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
    offset = np.empty(len(lengths), np.int64)
    offset[order] = before - np.repeat(before[first], np.diff([*first, len(lengths)]))
    return sequence, offset


def _round(lengths: np.ndarray, order: Iterable[int], sequence: np.ndarray, first: int, capacity: int) -> tuple[int, list[int]]:
    """Place pieces into new sequences numbered from ``first``; the next number, and the sequences with space left."""
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    enter = np.ones(capacity + 1, np.int64)  # what one more sequence of a gap adds to the sum of squares
    leave = np.full(capacity + 1, _NEVER)  # what one less adds
    enter[0] = 0
    for i in order:
        size = int(lengths[i])
        gap = capacity - size  # of a new sequence
        change = enter[:gap] + leave[size:capacity]
        best = int(change.argmin()) if gap else 0
        if gap and change[best] <= enter[gap]:
            gap, old = best, best + size
            sequence[i] = by_gap[old].pop()
            enter[old] -= 2
            leave[old] = 1 - 2 * len(by_gap[old]) if by_gap[old] else _NEVER
        else:
            sequence[i] = first
            first += 1
        if gap:
            by_gap[gap].append(int(sequence[i]))
            enter[gap] += 2
            leave[gap] = 1 - 2 * len(by_gap[gap])
    return first, [s for stack in by_gap for s in stack]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` of 1 to ``capacity``) its place.

    Adds ``sequence_id`` and ``offset``: within a sequence the offsets follow on
    from 0 without gaps and end at ``capacity`` at most. The other columns travel
    along, so leave out long ones. The pieces are written once to the shared
    folder; blocks of them, dealt at random, are placed independently. Repeated
    rows are placed as separate pieces, and no rows give no rows.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*names).withColumn("_row", F.monotonically_increasing_id()), "packing")
    full = rows.where(F.col("length") >= capacity)
    short = rows.where(F.col("length") < capacity)
    blocks = max(1, round(short.count() / PIECES_PER_BLOCK))
    schema = T.StructType([*short.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def one_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shuffled = np.argsort(mix(table.column("_row").to_numpy().astype(np.uint64)))
        table = table.take(pa.array(shuffled))
        sequence, offset = place(table.column("length").to_numpy(), capacity)
        number = 2 * (sequence * blocks + key[0].as_py())
        return table.drop_columns("_block").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    dealt = short.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    placed = dealt.groupBy("_block").applyInArrow(one_block, schema)
    alone = full.withColumn("sequence_id", 2 * F.col("_row") + 1).withColumn("offset", F.lit(0).cast("long"))
    return placed.unionByName(alone).drop("_row")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The place of every piece of every document, with a checksum of its token ids instead of the ids."""
    packed = pack(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids=False), capacity)
    return packed.select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
