"""Mixing documents of several sources so that each source gets its target number of words.

A document may belong to several sources. Documents with the same membership
form one pattern; how many words of each pattern serve each source is a
min-cost flow between patterns and targets, in which every further repetition
costs more than the one before, so texts repeat only where a target needs it.
Only one row per pattern reaches the driver. Which documents supply a
pattern's words is decided by a seeded order of the documents.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import numbered, stored

MOST_COPIES = 2
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
#: Slices of a pattern's seeded order, each small enough to be sorted by one task.
SLICES = 4096


def weighted_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES
) -> dict[str | None, float]:
    """Words wanted of each source: ``total_share`` of all words, shared by weight.

    The weights go to the sources in code point order (null last) and repeat. A
    target stops at ``most_copies`` times its source's size; the excess is shared
    among the others by weight until no target is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets, sharing = total_share * sum(sizes.values()), {}, names
    while sharing:
        unit = left / sum(weight[s] for s in sharing)
        above = [s for s in sharing if unit * weight[s] > most_copies * sizes[s]]
        if not above:
            return targets | {s: unit * weight[s] for s in sharing}
        targets |= {s: float(most_copies * sizes[s]) for s in above}
        left -= sum(targets[s] for s in above)
        sharing = [s for s in sharing if s not in targets]
    return targets


def route(supply: Mapping[str, int], members: Mapping[str, Sequence], targets: Mapping, most_copies: int = MOST_COPIES) -> dict[tuple, int]:
    """Words that each pattern gives each of its sources: a flow of least cost.

    The first use of a word costs 1, the next 3, then 5 and so on. Targets are met
    as far as the patterns and ``most_copies`` allow.
    """
    arcs: list[list] = []  # to, capacity left, cost; the reverse arc is at index ^ 1
    out: dict = {}

    def arc(a, b, capacity: int, cost: int) -> int:
        for tail, head, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(tail, []).append(len(arcs))
            arcs.append([head, room, price])
        return len(arcs) - 2

    begin, end = ("begin",), ("end",)
    used = {}
    for pattern, words in supply.items():
        for lap in range(most_copies):
            arc(begin, ("pattern", pattern), words, 2 * lap + 1)
        for source in members[pattern]:
            used[pattern, source] = arc(("pattern", pattern), ("source", source), most_copies * words, 0)
    for source, words in targets.items():
        arc(("source", source), end, round(words), 0)

    while True:
        cost, by, queue, waiting = {begin: 0}, {}, deque([begin]), {begin}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for i in out.get(node, ()):
                head, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(head, float("inf")):
                    cost[head], by[head] = cost[node] + price, i
                    if head not in waiting:
                        waiting.add(head)
                        queue.append(head)
        if end not in by:
            return {key: arcs[i ^ 1][1] for key, i in used.items()}
        path, node = [], end
        while node != begin:
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        words = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words
            arcs[i ^ 1][1] += words


def word_count(text):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(
    docs: DataFrame,
    sources_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    targets: Mapping[str | None, float] | None = None,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    draw_col: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``sources_col`` holds a source, or an array of the sources a document belongs
    to; null is a source of its own. Without ``targets`` they follow from
    ``weighted_targets``. Returns one row per row of ``docs``: the id, ``sources``
    (sorted), ``size`` in words, ``taken`` (repetitions counted, at most
    ``most_copies`` times the size) and ``uses``: each source with its
    ``source_size``, ``target`` and the words ``taken`` for it. Documents are taken
    whole except for the last one of a quota, of which only the missing words
    count. The order is drawn from ``draw_col`` (by default the id). Documents without words are never taken; no rows give no rows.
    """
    source = F.col(sources_col)
    several = docs.schema[sources_col].dataType.typeName() == "array"
    members = F.array_sort(F.array_distinct(F.coalesce(source, F.array(F.lit(None).cast("string"))))) if several else F.array(source.cast("string"))
    rows = docs.select(
        F.col(id_col).alias("id"), members.alias("sources"), word_count(F.col(text_col)).alias("size"), F.xxhash64(F.lit(seed), draw_col or id_col).alias("draw")
    )
    rows = stored(rows.withColumn("pattern", F.to_json("sources")).withColumn("slice", F.pmod("draw", F.lit(SLICES))), "mixing")

    slices = rows.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    supply = {r.pattern: r.words for r in slices.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    belongs = {p: json.loads(p) for p in supply}
    sizes: dict = {}
    for pattern, words in supply.items():
        for s in belongs[pattern]:
            sizes[s] = sizes.get(s, 0) + words
    if targets is None:
        targets = weighted_targets(sizes, most_copies=most_copies)
    flows = route(supply, belongs, {s: t for s, t in targets.items() if s in sizes}, most_copies)

    quotas = []
    for pattern, names in belongs.items():
        at, parts = 0, []
        for s in names:
            parts.append((s, sizes[s], float(targets.get(s, 0)), at, at := at + flows[pattern, s]))
        quotas.append((pattern, supply[pattern], parts))
    part = "array<struct<source:string,source_size:long,target:double,begin:long,end:long>>"
    quota = docs.sparkSession.createDataFrame(quotas, f"pattern string, supply long, parts {part}")

    earlier = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("pattern", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")).join(quota, "pattern")
    inside = Window.partitionBy("pattern", "slice").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(before, ["pattern", "slice"])

    def taken(p):
        """Overlap of the document's words, in each repetition of the pattern, with the part of the line that serves a source."""
        start = F.col("before") + F.col("inside")
        laps = [
            F.greatest(F.lit(0), F.least(p["end"], start + F.col("size") + lap * F.col("supply")) - F.greatest(p["begin"], start + lap * F.col("supply")))
            for lap in range(most_copies)
        ]
        return sum(laps[1:], laps[0])

    uses = F.transform("parts", lambda p: F.struct(p["source"].alias("source"), p["source_size"].alias("source_size"), p["target"].alias("target"), taken(p).alias("taken")))
    result = placed.select(F.col("id").alias(id_col), "sources", "size", uses.alias("uses"))
    return result.withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["taken"]))


def take_mix(docs: DataFrame, sources_col: str = "source", id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with the same columns; repeated ones as often as they are taken.

    A document of which only some words are wanted is included whole. ``options``
    are those of ``mix``.
    """
    rows = stored(numbered(docs).withColumn("row", F.monotonically_increasing_id()), "mixed-documents")
    source, key, text = (f"in{docs.columns.index(c)}" for c in (sources_col, id_col, text_col))
    taken = mix(rows, source, "row", text, draw_col=key, **options).where("taken > 0")
    copies = taken.select("row", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy"))
    return rows.join(copies, "row").drop("row", "copy").toDF(*docs.columns)
