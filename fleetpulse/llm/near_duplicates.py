"""Near-duplicates: documents whose five-word shingles agree to 80 percent or more.

Signatures come from ProbMinHash. Each shingle of a document starts a Poisson
process whose rate is the shingle's weight; every arrival falls into a random
register, and a register keeps the shingle that arrives first. Two documents
agree in a register with the probability Jaccard similarity of their weights. A
process stops once it is later than all registers, so most shingles draw one
number only. Documents that agree in a band of registers are first compared in
full with a few documents of the band, and verified links are joined to classes.
Then all documents of a band that are still in different classes are compared, so
that no link between them is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.components import connected
from fleetpulse.llm.storage import numbered, stored
from fleetpulse.llm.words import mix, split_words, text_batches, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 24 bands of 5 registers, two documents of similarity 0.8 share no band once in 14,000 times.
BANDS, ROWS = 24, 5
#: Texts that share a band but not a class are told apart by a longer signature, of which two bits per register are kept.
SKETCH_REGISTERS, SKETCH_TEXTS = 1024, 256
#: Two texts with fewer shingles than this are also compared by all of them, so that only true links leave the band.
#: Sketches of a handful of shingles say little: below the second bound they are not asked.
ALL_SHINGLES, SKETCH_SHINGLES = 512, 40
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: ``(text, hash, count)``; and two hashes of each text's word sequence.

    A text with fewer words than a shingle has all its words as its only one; a
    text without words has none.
    """
    words = split_words(texts)
    hashes, at = windows(words, size)
    owner, place = words.owner, np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    whole = [_sums(mix(words.hashes + place.astype(np.uint64) * _STEP * np.uint64(k)), words) for k in (1, 3)]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    owner, hashes = np.concatenate([owner[at], short]), np.concatenate([hashes, whole[0][short]])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])])[: len(owner)]
    first = np.flatnonzero(new)
    return owner[first], hashes[first], np.diff(np.append(first, len(owner))), *whole


def _sums(values: np.ndarray, words) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[words.first[1:]] - total[words.first[:-1]]


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signature of each text: the shingle that arrives first in each register; 0 for a text without shingles."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, draw = np.zeros(len(owner)), mix(hashes)
    active = np.arange(len(owner))
    while len(active):
        draw[active] = mix(draw[active] + _STEP)
        chance = ((draw[active] >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        time[active] -= np.log(chance) / weights[active]
        register = owner[active] * registers + (mix(draw[active]) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time[active])
        won = time[active] == first[register]
        winner[register[won]] = hashes[active[won]]
        latest = first.reshape(texts, registers).max(axis=1)
        active = active[time[active] <= latest[owner[active]]]
    return winner.reshape(texts, registers)


def probability_jaccard(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets, each given as sorted hashes and their weights.

    With equal weights this is the share of common elements.
    """
    common, i, j = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    if not len(common):
        return float(len(x[0]) == len(y[0]) == 0)
    a, b = x[1][i].astype(float), y[1][j].astype(float)
    only_a, only_b = x[1].sum() - a.sum(), y[1].sum() - b.sum()
    # relative to element i, each element counts with the larger of its two shares
    ratio = a / b
    order = np.argsort(ratio)
    above = np.append(np.cumsum(a[order][::-1])[::-1], 0)
    below = np.append(0, np.cumsum(b[order]))
    at = np.searchsorted(ratio[order], ratio)
    shares = a / (above[at] + only_a + ratio * (below[at] + only_b))
    return round(float(shares.sum()), 12)  # a similarity on the threshold must not fall below it


def _weights(counts: np.ndarray, weighted: bool) -> np.ndarray:
    return counts.astype(float) if weighted else np.ones(len(counts))


def _similarity(weighted: bool) -> Callable[..., Column]:
    """Function of two text columns: the probability Jaccard similarity of their shingles."""

    @F.arrow_udf(T.DoubleType())
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        out, done = [], 0
        for texts in text_batches(left):
            sides = []
            for side in (texts, right.slice(done, len(texts))):
                owner, hashes, counts, *_ = shingles(side)
                sides.append((hashes, _weights(counts, weighted), np.searchsorted(owner, np.arange(len(texts) + 1))))
            for k in range(len(texts)):
                x, y = ((hashes[at[k] : at[k + 1]], weights[at[k] : at[k + 1]]) for hashes, weights, at in sides)
                out.append(probability_jaccard(x, y))
            done += len(texts)
        return pa.array(out, pa.float64())

    return similarity


def _sketched(texts: DataFrame, weighted: bool) -> DataFrame:
    """``a`` and the sketch of its text: the low bits of 64 registers in one integer, then their second bits.

    The bits come from a hash of the shingle and the register, so that two shingles which meet in many
    registers agree by chance in each of them anew. ``few`` has all shingles of a text with fewer than
    ``ALL_SHINGLES``, and is null for others and where shingles have weights.
    """
    place = np.arange(SKETCH_REGISTERS, dtype=np.uint64) * _STEP

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SKETCH_TEXTS):
                part = batch.slice(start, SKETCH_TEXTS)
                owner, hashes, counts, *_ = shingles(part.column("text"))
                marks = signatures(owner, hashes, _weights(counts, weighted), len(part), SKETCH_REGISTERS)
                marks = mix(marks + place).reshape(-1, 64)
                bits = [((marks >> np.uint64(k) & np.uint64(1)) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64) for k in (0, 1)]
                sizes = np.bincount(owner, minlength=len(part))
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                few = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
                few = pc.if_else(pa.array((sizes < ALL_SHINGLES) & (not weighted)), few, pa.scalar(None, few.type))
                sketches = _lists(np.stack(bits, axis=1).reshape(len(part), -1))
                yield pa.RecordBatch.from_arrays([part.column("a"), sketches, few], ["a", "sketch", "few"])

    return texts.select("a", "text").mapInArrow(sketch, "a long, sketch array<long>, few array<long>")


def _unlike(x: Column, y: Column) -> Column:
    """Number of registers in which two sketches differ."""
    differ = [x[i].bitwiseXOR(y[i]).bitwiseOR(x[i + 1].bitwiseXOR(y[i + 1])) for i in range(0, SKETCH_REGISTERS // 32, 2)]
    return reduce(Column.__add__, map(F.bit_count, differ))


def _share(x: Column, y: Column, similarity: float) -> Column:
    """Whether two sets of shingles are similar enough, but for rounding."""
    common, both = F.size(F.array_intersect(x, y)), F.size(x) + F.size(y)
    return common >= (similarity - 1e-9) * (both - common)


def _most_unlike(similarity: float) -> int:
    """Registers in which sketches of texts of this similarity may differ; more do once in some 30,000 times."""
    chance = (1 - similarity) * 3 / 4  # two bits agree by chance in a quarter of the cases
    return math.ceil(SKETCH_REGISTERS * chance + 4 * math.sqrt(SKETCH_REGISTERS * chance * (1 - chance)))


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _sign(rows: DataFrame, weighted: bool) -> DataFrame:
    """``row``, two hashes of the word sequence, and one hash per band of the signature."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_batches(batch.column("text")):
                owner, hashes, counts, one, two = shingles(texts)
                marks = signatures(owner, hashes, _weights(counts, weighted), len(texts)).reshape(-1, BANDS, ROWS)
                bands = np.arange(BANDS, dtype=np.uint64) * np.ones((len(texts), 1), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * _STEP + marks[:, :, k])
                columns = [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), _lists(bands)]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(done, len(texts)), *columns], ["row", "one", "two", "bands"])
                done += len(texts)

    return rows.select("row", "text").mapInArrow(sign, "row long, one long, two long, bands array<long>")


def _classes(rows: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """``row``, ``root`` (equal for rows of one class) and ``n_links`` of every row."""
    signed = stored(_sign(rows, weighted), "signatures")
    # equal word sequences are one document from here on
    copies = signed.groupBy("one", "two").agg(F.min("row").alias("copy_of"), F.min_by("bands", "row").alias("bands"))
    keys = copies.select(F.col("copy_of").alias("a"), F.explode("bands").alias("key"))
    # Everyone in a band meets its first, its last and one random document, which joins most large classes.
    met = [F.min("a").alias("first"), F.max("a").alias("last"), F.min_by("a", F.xxhash64("a", "key")).alias("any")]
    buckets = keys.groupBy("key").agg(*met).where("first != last")
    members = stored(keys.join(buckets, "key"), "bands")
    pairs = members.select("a", F.explode(F.array("first", "last", "any")).alias("b")).where("a != b")
    links = _verified(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), rows, similarity, weighted)
    roots = stored(connected(links), "roots").withColumnRenamed("node", "copy_of")

    more = _verified(_apart(members, roots, rows, similarity, weighted), rows, similarity, weighted)
    joined = connected(_by_root(more, roots)).toDF("root", "joined_root")
    roots = copies.select("copy_of").join(roots, "copy_of", "left").withColumn("root", F.coalesce("root", "copy_of"))
    roots = roots.join(joined, "root", "left").select("copy_of", F.coalesce("joined_root", "root").alias("root"))

    ends = links.unionByName(more).select(F.explode(F.array("a", "b")).alias("copy_of")).groupBy("copy_of").agg(F.count(F.lit(1)).alias("n_links"))
    groups = copies.select("one", "two", "copy_of").join(ends, "copy_of", "left").join(roots, "copy_of")
    return signed.select("row", "one", "two").join(groups, ["one", "two"]).select("row", "root", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _apart(members: DataFrame, roots: DataFrame, rows: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """Pairs of a band that are in different classes, have not met yet, and whose sketches are alike.

    Only members outside a band's largest class look for others, so no pair within that class is formed. The
    sketches, and all shingles of all but long texts, are compared inside the join, so only pairs worth reading leave it.
    """
    placed = members.join(roots.withColumnRenamed("copy_of", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    placed = placed.where("a not in (first, last, any)").select("key", "a", "root")
    sizes = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("classes"))
    open_ends = stored(placed.join(mixed.where("classes > 1").drop("classes"), "key"), "apart")
    texts = rows.select(F.col("row").alias("a"), "text").join(open_ends.select("a").distinct(), "a")
    right = open_ends.join(stored(_sketched(texts, weighted), "sketches"), "a")
    left = right.where("root != largest").drop("largest")
    right = right.withColumnsRenamed({c: f"{c}_b" for c in ("a", "root", "sketch", "few")}).withColumn("settled", F.col("root_b") == F.col("largest")).drop("largest")
    short = F.col("few").isNotNull() & F.col("few_b").isNotNull()
    handful = F.least(F.size("few"), F.size("few_b")) < SKETCH_SHINGLES
    near = _unlike(F.col("sketch"), F.col("sketch_b")) <= _most_unlike(similarity)
    alike = F.when(short, (handful | near) & _share(F.col("few"), F.col("few_b"), similarity)).otherwise(near)
    once = F.col("settled") | (F.col("a") > F.col("a_b"))
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("root") != F.col("root_b")) & once & alike)
    return pairs.select(F.greatest("a", "a_b").alias("a"), F.least("a", "a_b").alias("b"))


def _by_root(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between documents as links between their classes."""
    for end in ("a", "b"):
        named = roots.toDF(end, "root")
        links = links.join(named, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    return links.select("a", "b")


def _verified(pairs: DataFrame, rows: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """The distinct pairs whose whole texts are similar enough."""
    texts = rows.select("row", "text")
    compared = pairs.distinct().join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(compared.where(_similarity(weighted)("text_a", "text_b") >= similarity).select("a", "b"), "links")


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents, written once with a unique row number."""
    named = numbered(docs).withColumn("row", F.monotonically_increasing_id())
    return stored(named.withColumnsRenamed({f"in{docs.columns.index(id_col)}": "id", f"in{docs.columns.index(text_col)}": "text"}), "documents")


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """The class of near-duplicates of every row: ``(id, class_id, class_size, n_links, kept)``.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``; with ``weighted``, a shingle counts as often
    as the text repeats it (probability Jaccard similarity). Classes are the connected components, and
    texts with equal words belong together. ``class_id`` is the smallest id of the
    class, ``kept`` is true on one row of each class, which has that id, and
    ``n_links`` counts the verified links to other texts. Texts without words, null
    ones included, form one class. Null ids come last; repeated ids are kept apart.
    """
    rows = _rows(docs.select(id_col, text_col), id_col, text_col)
    return _verdict(rows, similarity, weighted).select(F.col("id").alias(id_col), "class_id", "class_size", "n_links", "kept")


def _verdict(rows: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    classes = stored(_classes(rows, similarity, weighted).join(rows.select("row", "id"), "row"), "classes")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    first = classes.groupBy("root").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("class_size"))
    return classes.join(first, "root").withColumn("class_id", F.col("first.id")).withColumn("kept", F.col("row") == F.col("first.row"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``mark_near_duplicates`` keeps, with the same columns."""
    rows = _rows(docs, id_col, text_col)
    kept = rows.join(_verdict(rows, similarity, weighted).where("kept").select("row"), "row", "left_semi").drop("row")
    return kept.toDF(*docs.columns)
