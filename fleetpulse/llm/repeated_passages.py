"""Removal of passages that repeat earlier text, by relative Lempel-Ziv parsing.

Every document is parsed, left to right, into copies of text that comes earlier
in the table and new text in between. The reference is all earlier text, indexed
by its runs of ``least`` words; the index is spread over blocks, and every run is
looked up in all of them. A copy is extended as long as its source goes on. Runs
that straddle the border of two copies are looked up like all others, so a
passage put together from several sources is found whole.

Only runs that can repeat are exchanged between blocks: each run has an anchor,
the smallest hash of eight words within it, and equal runs have equal anchors.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.blocks import Tally, in_blocks
from fleetpulse.llm.words import run_hashes, split_words, text_batches, windows

LEAST_WORDS = 20
_ANCHOR_WORDS = 8


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = pick(values[: max(0, len(values) - step)], values[step:])
        done += step
    return values


def _anchors(texts: pa.Array, least: int) -> np.ndarray:
    """Anchors of all runs, one for each place where an anchor stands."""
    grams = run_hashes(split_words(texts).hashes, min(_ANCHOR_WORDS, least))
    width = least - min(_ANCHOR_WORDS, least) + 1
    smallest = _sliding(grams, width, np.minimum)
    if not len(smallest):
        return smallest
    around = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    return grams[_sliding(around, width, np.maximum) == grams]


def _runs(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor, text and first word of every run: ``(hashes, anchors, owners, starts)``."""
    words = split_words(texts)
    hashes, at = windows(words, least)
    smallest = _sliding(run_hashes(words.hashes, min(_ANCHOR_WORDS, least)), least - min(_ANCHOR_WORDS, least) + 1, np.minimum)
    owner = words.owner[at]
    return hashes, smallest[at], owner, at - words.first[owner]


def _block_runs(table: pa.Table, least: int) -> tuple[np.ndarray, ...]:
    """The same for a whole block, whose rows are in document order."""
    parts, rows = [], 0
    for texts in text_batches(table.column("text")):
        hashes, anchors, owner, start = _runs(texts, least)
        parts.append((hashes, anchors, owner + rows, start))
        rows += len(texts)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Remove every word covered by a run of ``least`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document;
    null ids come last. Runs are judged on the input, not on what is left. Returns
    per row: the id, ``n_words``, ``n_removed``, ``kept_text`` (remaining words joined
    by one space) and ``copies``: ``start`` and ``length`` in words of each copied span
    with ``source_id`` and ``source_start`` of its earliest source. A null text has no
    words; texts shorter than a run stay whole. Rows that repeat an id are kept apart.
    """
    id_type = docs.schema[id_col].dataType
    rows = in_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    blocks = rows.groupBy("block")  # the texts are shuffled once for all three uses

    def list_anchors(table: pa.Table) -> pa.Table:
        tally = Tally()
        for texts in text_batches(table.column("text")):
            tally.add(*np.unique(_anchors(texts, least), return_counts=True))
        anchors, n = tally.merged()
        return pa.table({"block": np.full(len(n), table.column("block")[0].as_py(), np.int32), "anchor": anchors.view(np.int64), "n": n})

    anchors = blocks.applyInArrow(list_anchors, "block int, anchor long, n long")
    repeated = anchors.withColumn("n", F.sum("n").over(Window.partitionBy("anchor"))).where("n > 1").select("block", "anchor")

    run_type = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("run", T.LongType()), T.StructField("id", id_type), T.StructField("start", T.IntegerType())])

    def list_runs(table: pa.Table, repeated: pa.Table) -> pa.Table:
        """The first place in the block of each run whose anchor occurs more than once."""
        if not table.num_rows or not repeated.num_rows:
            return pa.table({f.name: pa.array([], t) for f, t in zip(run_type, (pa.int32(), pa.int64(), table.schema.field("id").type, pa.int32()), strict=True)})
        table = table.sort_by("id")
        hashes, anchor, owner, start = _block_runs(table, least)
        able = np.flatnonzero(np.isin(anchor, repeated.column("anchor").to_numpy().view(np.uint64)))
        runs, first = np.unique(hashes[able], return_index=True)
        first = able[first]
        block = np.full(len(runs), table.column("block")[0].as_py(), np.int32)
        return pa.table({"block": block, "run": runs.view(np.int64), "id": table.column("id").take(pa.array(owner[first])), "start": start[first].astype(np.int32)})

    runs = blocks.cogroup(repeated.groupBy("block")).applyInArrow(list_runs, run_type)
    place = F.struct(F.col("id").isNull().alias("last"), "id", "start")
    earliest = runs.withColumn("place", place).withColumn("first", F.min("place").over(Window.partitionBy("run")))
    elsewhere = earliest.where(F.col("place") != F.col("first")).select("block", "run", F.col("first.id").alias("id"), F.col("first.start").alias("start"))

    copy = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("source_id", id_type), T.StructField("source_start", T.IntegerType())])
    schema = T.StructType(
        [T.StructField(id_col, id_type), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
        + [T.StructField("kept_text", T.StringType()), T.StructField("copies", T.ArrayType(copy))]
    )

    def parse(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        hashes, _, owner, start = _block_runs(table, least)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        source, source_start = owner[first][which], start[first][which]
        copied = first[which] != np.arange(len(hashes))
        # a run that starts earlier in another block has its source there, wherever it stands in this one
        known = elsewhere.column("run").to_numpy().view(np.uint64)
        order = np.argsort(known)
        if len(known):
            at = order[np.minimum(np.searchsorted(known, hashes, sorter=order), len(known) - 1)]
            outside = known[at] == hashes
            source = np.where(outside, table.num_rows + at, source)
            source_start = np.where(outside, elsewhere.column("start").to_numpy()[at], source_start)
            copied |= outside
        ids = pa.chunked_array([*table.column("id").chunks, *elsewhere.column("id").chunks], table.column("id").type).combine_chunks()
        code = ids.dictionary_encode().indices.fill_null(-1).to_numpy()  # equal for equal ids

        at = np.flatnonzero(copied)
        owner, start, source, source_start = owner[at], start[at], source[at], source_start[at]
        goes_on = (np.diff(owner) == 0) & (np.diff(start) == 1) & (np.diff(code[source]) == 0) & (np.diff(source_start) == 1)
        begin = np.flatnonzero(np.concatenate([[True], ~goes_on])[: len(at)])
        length = np.diff(np.append(begin, len(at))) + least - 1
        copies = pa.StructArray.from_arrays(
            [pa.array(start[begin].astype(np.int32)), pa.array(length.astype(np.int32)), ids.take(pa.array(source[begin])), pa.array(source_start[begin].astype(np.int32))],
            copy.names,
        )
        ends = np.searchsorted(owner[begin], np.arange(table.num_rows + 1)).astype(np.int32)

        texts, totals, removed, done = [], [], [], 0
        for part in text_batches(table.column("text")):
            words = split_words(part)
            a, b = ends[done], ends[done + len(part)]
            first = words.first[owner[begin[a:b]] - done] + start[begin[a:b]]
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + length[a:b], -1)
            kept = np.cumsum(depth)[:-1] == 0
            for text, x, y in zip(part.to_pylist(), words.first, words.first[1:], strict=False):
                pieces = (text or "").encode().split()
                stays = kept[x:y]
                texts.append(b" ".join(pieces if stays.all() else compress(pieces, stays.tolist())))
                totals.append(y - x)
                removed.append(y - x - np.count_nonzero(stays))
            done += len(part)
        columns = [table.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.Table.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), copies)], schema.names)

    return blocks.cogroup(elsewhere.groupBy("block")).applyInArrow(parse, schema)
