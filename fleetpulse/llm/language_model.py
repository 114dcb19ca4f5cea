"""Class-based n-gram language model: learned from a corpus, applied to every text.

Words belong to classes. The probability of a word is that of its class after
the class of the word before, times its own share of the class. Exchange
clustering finds the classes: each word moves to the class in which the corpus
becomes most likely. The most frequent words, the core, move one by one until no
move helps, while all others move in groups of the same ending. Then every other
word that occurs ``OWN_CLASS`` times or more moves from its group to the class that
suits its own neighbours best. Only rarer words keep the class of their ending:
they say little about their class, but their ending does.

Word counts are exact, over the whole corpus. They meet the texts in blocks:
each block asks for the counts of the words it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.blocks import Tally, in_blocks
from fleetpulse.llm.storage import stored
from fleetpulse.llm.words import Words, mix, split_words, text_batches

#: Words of the core, groups of all others by ending, and classes.
FREQUENT_WORDS = 767
ENDINGS = 256
CLASSES = 48
#: Occurrences from which a word outside the core has a class of its own.
OWN_CLASS = 10
_UNITS = 1 + FREQUENT_WORDS + ENDINGS  # unit 0 is the end of a text
_END = np.uint64(0)  # stands for the end of a text among word hashes
#: Bits of a word's key that give way to a kind of neighbour: a class after the word, a class before it, or the word itself.
_BESIDE = 127 << 8
_ITSELF = 2 * CLASSES


def _word_keys(words: Words) -> np.ndarray:
    """A 64-bit key per word: its hash, with the group of its last three bytes in the low byte."""
    tail = np.zeros(len(words.hashes), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(words.end - back, words.begin)
        tail = tail * np.uint64(256) + words.data[at] if len(at) else tail
    return (words.hashes & ~np.uint64(ENDINGS - 1)) | (mix(tail) % np.uint64(ENDINGS))


def _with_ends(words: Words, values: np.ndarray, end) -> np.ndarray:
    """One value per word, and ``end`` after the last word of each text."""
    out = np.full(len(values) + len(words.first) - 1, end, values.dtype)
    out[np.arange(len(values)) + words.owner] = values
    return out


def _units(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What is clustered, for each key: 0 is an end; then frequent words, then endings."""
    units = 1 + FREQUENT_WORDS + (keys % np.uint64(ENDINGS)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        units = np.where(frequent[at] == keys, 1 + at, units)
    return np.where(keys == _END, 0, units)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (key) and ``n`` for every distinct token of the column ``text``, ends included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for last, batch in _then_last(batches):
            for part in text_batches(batch.column("text")) if batch else ():
                words = split_words(part, lower=True)
                tally.add(*np.unique(_word_keys(words), return_counts=True))
                tally.add(np.array([_END]), np.array([len(part)]))
            for keys, counts in tally.flush(last):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _then_last(batches: Iterable) -> Iterator[tuple[bool, object]]:
    """``(False, batch)`` for each batch, then ``(True, None)``."""
    for batch in batches:
        yield False, batch
    yield True, None


def count_pairs(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each clustered unit follows each other one: a square matrix of fixed size."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_UNITS * _UNITS, np.int64)
        for batch in batches:
            for part in text_batches(batch.column("text")):
                words = split_words(part, lower=True)
                units = _units(_with_ends(words, _word_keys(words), _END), frequent)
                total += np.bincount(np.concatenate([[0], units[:-1]]) * _UNITS + units, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    cells = texts.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(_UNITS * _UNITS)
    pairs[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return pairs.reshape(_UNITS, _UNITS)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _gains(table: np.ndarray, row: np.ndarray, column: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How much likelier the pairs become when a unit joins each of the classes.

    ``table`` counts the pairs of classes without the unit, ``row`` and ``column`` the
    classes after and before it, and ``own`` how often it follows itself. All may have
    a leading axis for several units.
    """
    flat = _f(table)
    right, left = _f(table + row[..., None, :]) - flat, _f(table + column[..., None]) - flat
    corner, old, total = (np.diagonal(x, axis1=-2, axis2=-1) for x in (table, flat, right + left))
    own = np.asarray(own)[..., None]
    gain = right.sum(-1) + left.sum(-2) - total + _f(corner + row + column + own) - old
    follows, leads = table.sum(-2), table.sum(-1)
    gain -= _f(leads + row.sum(-1, keepdims=True) + own) - _f(leads)
    return gain - (_f(follows + column.sum(-1, keepdims=True) + own) - _f(follows))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """Class of each unit: moves single units while the likelihood of the pairs grows."""
    units = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    member = np.empty(units, np.int64)
    member[order] = np.minimum(np.arange(units), classes - 1)
    one = np.eye(classes)[member]
    table = one.T @ pairs @ one
    after, before = pairs @ one, pairs.T @ one  # of each unit: counts of the classes after and before it
    for _ in range(sweeps):
        moved = 0
        for u in order:
            row, column, own, c = after[u], before[u], pairs[u, u], member[u]
            if not row.any() and not column.any():
                continue
            table[c] -= row
            table[:, c] -= column
            table[c, c] += own
            row, column = row.copy(), column.copy()
            row[c] -= own
            column[c] -= own
            gain = _gains(table, row, column, own)
            best = int(gain.argmax())
            if gain[best] <= gain[c] + 1e-6:
                best = c
            table[best] += row
            table[:, best] += column
            table[best, best] += own
            if best != c:
                member[u] = best
                moved += 1
                after[:, c] -= pairs[:, u]
                after[:, best] += pairs[:, u]
                before[:, c] -= pairs[u]
                before[:, best] += pairs[u]
        if not moved:
            break
    return member


@dataclass
class Core:
    """Classes of the most frequent words and of all endings; its size is fixed."""

    frequent: np.ndarray  # keys of the core's words
    member: np.ndarray  # class of each unit
    table: np.ndarray  # how often each class follows each other one

    def classes(self, keys: np.ndarray) -> np.ndarray:
        return self.member[_units(keys, self.frequent)]


def cluster_core(counts: DataFrame, texts: DataFrame) -> Core:
    """Classes of the core of a corpus, from its ``count_words`` table and its texts."""
    top = counts.where(F.col("word") != 0).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = np.sort(top.column("word").to_numpy().view(np.uint64))
    pairs = count_pairs(texts, frequent)
    member = exchange(pairs)
    one = np.eye(CLASSES)[member]
    return Core(frequent, member, one.T @ pairs @ one)


def _count_neighbours(texts: DataFrame, core: Core) -> DataFrame:
    """``word`` (key without the bits of ``_BESIDE``), ``beside`` and ``n``: the neighbours of each word outside the core."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(4_000_000)
        for last, batch in _then_last(batches):
            for part in text_batches(batch.column("text")) if batch else ():
                words = split_words(part, lower=True)
                keys = _with_ends(words, _word_keys(words), _END)
                units = _units(keys, core.frequent)
                classes, at = core.member[units], np.flatnonzero(units > FREQUENT_WORDS)
                # an end stands after the last word of each text, and before the first one
                again = at[keys[at] == keys[at - 1]]
                beside = np.concatenate([classes[at + 1], CLASSES + classes[at - 1], np.full(len(again), _ITSELF)])
                keys = keys[np.concatenate([at, at, again])] & ~np.uint64(_BESIDE)
                tally.add(*np.unique(keys | beside.astype(np.uint64) << np.uint64(8), return_counts=True))
            for keys, found in tally.flush(last):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(found)], ["pair", "n"])

    pairs = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.select(_short(F.col("pair")).alias("word"), F.shiftright(F.col("pair").bitwiseAND(_BESIDE), 8).cast("int").alias("beside"), "n")


def _short(word: Column) -> Column:
    return word.bitwiseAND(~_BESIDE)


def _best_classes(neighbours: DataFrame, core: Core) -> DataFrame:
    """``short`` (key without the bits of ``_BESIDE``) and ``class`` of every word outside the core that is not rare."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                lists, each = part.column("beside"), np.arange(len(part))
                beside = np.zeros((len(part), _ITSELF + 1))
                cells = lists.flatten()
                beside[np.repeat(each, lists.value_lengths().to_numpy()), cells.field("beside").to_numpy()] = cells.field("n").to_numpy()
                after, before, own = beside[:, :CLASSES], beside[:, CLASSES:_ITSELF], beside[:, _ITSELF]
                now = core.classes(part.column("word").to_numpy().view(np.uint64))
                table = np.repeat(core.table[None], len(part), axis=0)
                table[each, now] -= after
                table[each, :, now] -= before
                table[each, now, now] += own
                after[each, now] -= own
                before[each, now] -= own
                best = _gains(table, after, before, own).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(best.astype(np.int32))], ["short", "class"])

    occurs = F.sum(F.when(F.col("beside") < CLASSES, F.col("n")))
    words = neighbours.groupBy("word").agg(F.collect_list(F.struct("beside", "n")).alias("beside"), occurs.alias("occurs"))
    return words.where(F.col("occurs") >= OWN_CLASS).select("word", "beside").mapInArrow(place, "short long, class int")


def classify_words(counts: DataFrame, texts: DataFrame, core: Core) -> DataFrame:
    """``count_words`` table of a corpus with the ``class`` of every word."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual = pa.array(core.classes(batch.column("word").to_numpy().view(np.uint64)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pc.coalesce(batch.column("class"), usual)], ["word", "n", "class"])

    best = _best_classes(_count_neighbours(texts, core), core)
    placed = counts.withColumn("short", _short(F.col("word"))).join(best, "short", "left")
    return placed.select("word", "n", "class").mapInArrow(fill, "word long, n long, class int")


def _before(classes: np.ndarray) -> np.ndarray:
    """The class before each token of whole texts; each text starts after an end, as it ends with one."""
    return np.concatenate([classes[-1:], classes[:-1]])


def transitions(classified: DataFrame, tokens: np.ndarray) -> np.ndarray:
    """log10 probability of a class after another, from texts given as ``classes`` of their tokens."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8).astype(np.int64)
            total += np.bincount(_before(classes) * CLASSES + classes, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    cells = classified.select("classes").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES * CLASSES)
    table[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    table = table.reshape(CLASSES, CLASSES)
    overall = (tokens + 1) / (tokens.sum() + CLASSES)
    return np.log10((table + 5 * overall) / (table.sum(1, keepdims=True) + 5))


def score_texts(docs: DataFrame, learn_from: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where ``learn_from`` is true.

    Tokens are the words of the text, A-Z in lower case, and one end. Returns the
    id and ``learn_from`` of each row with ``n_tokens``, ``n_known`` (tokens that the
    corpus has), ``train_tokens``, ``score`` (log10 probability of the text),
    ``perplexity`` per token and, for comparison, ``base_score`` by single words
    with add-one smoothing. A null text counts as empty; ids may be null or repeat.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(learn_from).alias("learn"), F.col(text_col).alias("text"))
    corpus = rows.where("learn").select("text")
    counts = stored(count_words(corpus), "word-counts")
    core = cluster_core(counts, corpus)
    counts = stored(classify_words(counts, corpus, core), "word-classes")
    sizes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[sizes.column("class").to_numpy()], distinct[sizes.column("class").to_numpy()] = sizes.column("n").to_numpy(), sizes.column("words").to_numpy()
    # the counts that a class's words share, plus one for each word and the unknown ones
    share, everything = np.log10(tokens + distinct + 1), np.log10(tokens.sum() + distinct.sum() + 1)

    blocks = in_blocks(rows)

    def ask(texts: pa.Table) -> pa.Table:
        tally = Tally()
        for part in text_batches(texts.column("text")):
            keys = np.unique(_word_keys(split_words(part, lower=True)))
            tally.add(keys, np.ones(len(keys), np.int64))
        keys, _ = tally.merged()
        return pa.table({"block": np.full(len(keys), texts.column("block")[0].as_py(), np.int32), "word": keys.view(np.int64)})

    # both uses of the blocks group them alike, so the texts are shuffled once
    asked = blocks.groupBy("block").applyInArrow(ask, "block int, word long")
    known = asked.join(counts, "word").select("block", "word", "n", "class")
    ends = int(corpus.count())
    kind = docs.schema[id_col].dataType
    middle = T.StructType(
        [T.StructField("id", kind), T.StructField("learn", T.BooleanType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType())]
        + [T.StructField("within", T.DoubleType()), T.StructField("base_score", T.DoubleType()), T.StructField("classes", T.BinaryType())]
    )

    def classify(texts: pa.Table, counted: pa.Table) -> pa.Table:
        """Of each text: the class of every token, and log10 of the tokens' shares of their classes."""
        known_keys = counted.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known_keys)
        known_keys = np.append(known_keys[order], np.uint64(2**64 - 1))
        known_counts = np.append(counted.column("n").to_numpy()[order], 0)
        known_classes = np.append(counted.column("class").to_numpy()[order], 0)
        sums, rows = [], []
        for part in text_batches(texts.column("text")):
            words = split_words(part, lower=True)
            keys = _with_ends(words, _word_keys(words), _END)
            at = np.searchsorted(known_keys, keys)
            found = (known_keys[at] == keys) & (at < len(known_keys) - 1)
            n = np.where(keys == _END, ends, np.where(found, known_counts[at], 0))
            classes = np.where(found, known_classes[at], core.classes(keys))
            owner = np.repeat(np.arange(len(part)), words.counts + 1)
            shares = np.log10(n + 1) - share[classes], np.log10(n + 1) - everything
            sums.append([words.counts + 1] + [np.bincount(owner, x, len(part)) for x in (n > 0, *shares)])
            edges, classes = (words.first + np.arange(len(words.first))).tolist(), classes.astype(np.uint8).tobytes()
            rows += [classes[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        n_tokens, known, within, base = np.concatenate(sums, axis=1)
        columns = [texts.column("id"), texts.column("learn"), n_tokens.astype(np.int64), known.astype(np.int64), within, base, pa.array(rows, pa.binary())]
        return pa.Table.from_arrays([c if isinstance(c, (pa.ChunkedArray, pa.Array)) else pa.array(c) for c in columns], middle.names)

    classified = stored(blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(classify, middle), "text-classes")
    transition = transitions(classified.where("learn"), tokens)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint8)
            steps = np.bincount(np.repeat(np.arange(len(batch)), lengths), transition[_before(classes), classes], len(batch))
            scores = batch.column("within").to_numpy() + steps
            columns = [*batch.columns[:4], np.full(len(batch), int(tokens.sum())), scores, 10 ** (-scores / lengths), batch.column("base_score")]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema.names)

    schema = T.StructType(
        [T.StructField(id_col, kind), T.StructField(learn_from, T.BooleanType())]
        + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
        + [T.StructField(c, T.DoubleType()) for c in ("score", "perplexity", "base_score")]
    )
    return classified.mapInArrow(score, schema)
