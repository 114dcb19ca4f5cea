"""Fingerprints that follow edit distance: Order MinHash.

A text is the sequence of its pairs of neighbouring words (its runs), each numbered by how often it
occurred before. Every component of the fingerprint picks minimal runs by a hash of
its own (the smallest and the largest value, which is the smallest of the reversed
hash), puts them in the order in which the text has them, and hashes the pair.
Moving a passage changes that order, so likeness falls with edits that a
set of runs would not notice. Very long words count as runs of characters, so text
without spaces has a fingerprint too. All of it is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.operators.sequence import previous_row

#: Pairs of runs in a fingerprint.
PAIRS = 32
#: Words longer than this, as in text without spaces, count as their runs of so many characters.
LONG_WORD, CHARACTERS = 40, 8
#: Low bits of a key that hold the place of a run; no text has more words.
_PLACE = (1 << 30) - 1


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _units(words: Column) -> Column:
    """The words, with every long one replaced by its overlapping runs of characters."""
    spell = lambda characters: F.transform(characters, lambda _, i: F.array_join(F.slice(characters, i + 1, CHARACTERS), ""))
    cut = F.transform(words, lambda word: F.when(F.length(word) > LONG_WORD, _let(F.split(word, ""), spell)).otherwise(F.array(word)))
    return F.when(F.exists(words, lambda word: F.length(word) > LONG_WORD), F.flatten(cut)).otherwise(words)


def _sorted_runs(text: Column) -> Column:
    """A key for every run, sorted: its hash above, its place below. The last word stands alone."""

    def keys(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)).bitwiseAND(~_PLACE).bitwiseOR(i.cast("long")))

    return F.sort_array(_let(_let(F.split(text, r"[\x20\x09-\x0D]+"), _units), keys))


def _repeated_runs(runs: Column) -> Column:
    """A key for each run that came before in the text: the hash of the run and of how often it did, and its place."""
    hashed = lambda key: key.bitwiseAND(~_PLACE)
    again = F.filter(runs, lambda key, i: (i > 0) & (hashed(key) == hashed(F.get(runs, F.greatest(i - 1, F.lit(0))))))

    def number(repeats: Column) -> Column:
        """``repeats`` is sorted, so equal runs stand together in the order of their places."""
        starts = F.filter(
            F.transform(repeats, lambda key, i: F.when((i == 0) | (hashed(key) != hashed(F.get(repeats, F.greatest(i - 1, F.lit(0))))), i)), lambda i: i.isNotNull()
        )

        def group(starts: Column) -> Column:
            def one(start: Column, k: Column) -> Column:
                same = F.slice(repeats, start + 1, F.coalesce(F.get(starts, k + 1), F.size(repeats)) - start)
                return F.transform(same, lambda key, nth: F.xxhash64(hashed(key), nth + 1).bitwiseAND(~_PLACE).bitwiseOR(key.bitwiseAND(_PLACE)))

            return F.flatten(F.transform(starts, one))

        return _let(starts, group)

    return _let(again, number)


def with_fingerprints(rows: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """``keys`` (unique per row) and the ``fingerprint`` of each text, an array of ``PAIRS`` numbers.

    If ``rows`` are partitioned by one of the keys, nothing is shuffled. An empty
    text has a fingerprint too; equal texts have equal ones.
    """
    runs = rows.select(*keys, _sorted_runs(F.col(text_col)).alias("runs"))
    # A run's first occurrence is its hash alone. Later ones stand in the list too, but with the same hash the
    # earliest place wins; numbered, they are added once more.
    units = runs.select(*keys, F.explode(F.concat("runs", _repeated_runs(F.col("runs")))).alias("unit"))
    place = F.col("unit").bitwiseAND(_PLACE)
    draw = lambda k: F.xxhash64(F.col("unit").bitwiseAND(~_PLACE), F.lit(k)).bitwiseAND(~_PLACE)
    draws = units.select(*keys, place.alias("place"), *[draw(k).alias(f"draw{k}") for k in range(PAIRS)])
    lows = [F.min(F.col(f"draw{k}").bitwiseOR(F.col("place"))).alias(f"min{k}") for k in range(PAIRS)]
    highs = [F.max(F.col(f"draw{k}").bitwiseOR(_PLACE - F.col("place"))).alias(f"max{k}") for k in range(PAIRS)]

    def pair(k: int) -> Column:
        low, high = (F.col(f"{side}{k}") for side in ("min", "max"))
        first = low.bitwiseAND(_PLACE) <= _PLACE - high.bitwiseAND(_PLACE)
        a, b = F.when(first, low).otherwise(high), F.when(first, high).otherwise(low)
        return F.xxhash64(a.bitwiseAND(~_PLACE), b.bitwiseAND(~_PLACE)).bitwiseAND(0x7FFFFFFF).cast("int")

    return draws.groupBy(*keys).agg(*lows, *highs).select(*keys, F.array(*[pair(k) for k in range(PAIRS)]).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two fingerprints."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(PAIRS))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0"))
    return F.array_join(digits, "")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the edited copy the last quarter of the characters gives way to as many
    first characters of the next document in id order; the first document follows
    the last. Returns per row: the id, ``n_chars``, ``edited_sha256``, the arrays
    ``fingerprint`` and ``edited_fingerprint``, and ``near_edited`` and ``near_next``:
    likeness to the edited copy and to the next document. A null text counts as
    empty. A null id has no next document: the quarter is only cut off, and
    ``near_next`` is null. Of rows that repeat an id, one stands for the next document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    placed, unplaced = texts.where("id is not null"), texts.where("id is null")
    sizes = placed.groupBy("id").agg(F.max(F.length("text")).alias("n"))
    sizes = stored(sizes, "sizes")
    last = sizes.agg(F.max(F.struct("id", "n")).alias("last")).first()["last"] or (None, None)
    before = previous_row(sizes, "id", ["id", "n"]).select(
        "id", F.coalesce("prev_id", F.lit(last[0])).alias("before"), F.coalesce("prev_n", F.lit(last[1])).alias("before_n")
    )

    quarter = lambda n: F.floor(n / 4).cast("int")
    heads = placed.join(before, "id").select(F.col("before").alias("id"), F.left("text", quarter(F.col("before_n"))).alias("head"))
    heads = heads.groupBy("id").agg(F.max("head").alias("head"))
    n = F.length("text")
    edited = F.concat(F.left("text", n - quarter(n)), F.left(F.coalesce("head", F.lit("")), quarter(n)))
    both = placed.join(heads, "id", "left")  # reads the shuffled texts of the join before again
    parts = [rows.select("id", n.alias("n_chars"), "text", edited.alias("edited_text")) for rows in (both, unplaced.withColumn("head", F.lit("")))]
    prints = stored(_both_fingerprints(parts[0]).unionByName(_both_fingerprints(parts[1])), "fingerprints")

    following = prints.groupBy("id").agg(F.max("fingerprint").alias("next")).join(before, "id").select(F.col("before").alias("id"), "next")
    return prints.join(following, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("n_chars").cast("long"),
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def _both_fingerprints(rows: DataFrame) -> DataFrame:
    """``fingerprint`` and ``edited_fingerprint`` of rows with ``text`` and ``edited_text``.

    Rows dealt by id stay where they are.
    """
    keys = ["id", "row", "n_chars", "edited_sha256"]
    versions = F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), F.col("edited_text").alias("text")))
    named = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("edited_sha256", F.sha2("edited_text", 256))
    named = named.select(*keys, F.explode(versions).alias("version"))
    prints = with_fingerprints(named.select(*keys, "version.edit", "version.text"), "text", [*keys, "edit"])
    names = ("fingerprint", "edited_fingerprint")
    return prints.groupBy(*keys).agg(*[F.max(F.when(F.col("edit") == k, F.col("fingerprint"))).alias(c) for k, c in enumerate(names)])
