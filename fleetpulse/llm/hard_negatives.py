"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products. One more component, which fills every candidate up to
the same norm, turns the largest inner product into the smallest distance, so a
cover tree can search for it. Its nodes hold the candidates within a radius
around a centre, and radii halve from level to level. A node's distance and radius
bound the scores inside it: the search takes the most promising node first and
leaves out nodes that lie outside the wanted range of scores or below what is found
already. Candidates that no ball holds together are compared directly, as are leaves.

Candidates are dealt to blocks with a tree each, anchors to groups; each pair of
block and group is one unit of work, and the best of all blocks are merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.storage import stored

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least this many hundredths of its positive.
LEAST_PERCENT = 80

#: Components of the candidates of a block, and of the vectors asked for together.
BLOCK_COMPONENTS = 1 << 21
GROUP_COMPONENTS = 1 << 19

_LEAF = 256  # candidates compared at once without a further level
_CHILDREN = 32  # balls tried per node
_CELLS = 1 << 22  # scores held at once


@dataclass
class Node:
    """Candidates within ``radius`` of ``centre``; those that no child holds are ``members``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, held: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """The tree over the rows ``held`` of ``points``.

    Each child is a ball of half its parent's radius around a point that no ball
    before it holds. Balls with few points are not worth a node; after some tries
    the points left are the node's own members.
    """
    held = np.arange(len(points)) if held is None else held
    centre = points[held].mean(axis=0) if centre is None else centre
    radius = float(np.sqrt(((points[held] - centre) ** 2).sum(axis=1).max()))
    node = Node(centre, radius, held)
    left = held
    for _ in range(_CHILDREN if radius else 0):
        if len(left) <= _LEAF:
            break
        middle = points[left[0]]
        near = ((points[left] - middle) ** 2).sum(axis=1) <= (radius / 2) ** 2
        if near.sum() > _LEAF // 8:
            node.children.append(cover_tree(points, left[near], middle))
            left = left[~near]
        else:  # try others first
            left = np.roll(left, -1)
    node.members = left
    return node


@dataclass
class Questions:
    """What is searched for: the ``k`` best rows of the same or of other labels within a range of scores."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    same: bool
    low: np.ndarray
    high: np.ndarray
    k: int


def search(points: np.ndarray, ids: np.ndarray, labels: np.ndarray, q: Questions) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Question, row and score of the best answers, best first, ties by smaller id; exact."""
    norms = (points**2).sum(axis=1)
    widest = norms.max(initial=0)
    lifted = np.column_stack([points, np.sqrt(widest - norms)])
    asked = np.column_stack([q.vectors, np.zeros(len(q.vectors))])
    reach = (asked**2).sum(axis=1) + widest
    slack = 1e-9 * (reach + 1)  # rounding of bounds never loses a row
    floor = q.low.copy()  # rows below it cannot be among the answers
    found = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.float64))

    def bounds(node: Node) -> tuple[np.ndarray, np.ndarray]:
        distance = np.sqrt(np.maximum(reach - widest + (node.centre**2).sum() - 2 * asked @ node.centre, 0))
        nearest = np.maximum(distance - node.radius, 0)
        return (reach - (distance + node.radius) ** 2) / 2 - slack, (reach - nearest**2) / 2 + slack

    queue: list[tuple[float, int, Node, np.ndarray, np.ndarray]] = []

    def push(node: Node) -> None:
        least, most = bounds(node)
        heappush(queue, (-float(most.max(initial=-np.inf)), id(node), node, least, most))

    if len(points) and len(asked):
        push(cover_tree(lifted))
    while queue:
        _, _, node, least, most = heappop(queue)
        open_ = np.flatnonzero((most >= floor) & (least <= q.high))
        if not len(open_):
            continue
        for child in node.children:
            push(child)
        for part in np.array_split(open_, -(-len(open_) * len(node.members) // _CELLS)) if len(node.members) else []:
            hits = _compare(points, ids, labels, q, node.members, part, floor)
            found = _best(*(np.concatenate(pair) for pair in zip(found, hits, strict=True)), ids, q.k)
            _raise(floor, found, q.k)
    return found


def _compare(points, ids, labels, q: Questions, members, part, floor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All members that may be among the answers of the questions ``part``."""
    scores = q.vectors[part] @ points[members].T
    fits = (scores >= floor[part, None]) & (scores <= q.high[part, None])
    fits &= (labels[members] == q.labels[part, None]) == q.same
    fits &= ids[members] != q.ids[part, None]
    if np.count_nonzero(fits) > 8 * q.k * len(part):  # too many: keep those that fewer than k others exceed
        masked = np.where(fits, scores, -np.inf)
        fits &= scores >= np.partition(masked, len(members) - q.k, axis=1)[:, len(members) - q.k, None]
    question, row = np.nonzero(fits)
    return part[question], members[row], scores[question, row]


def _best(question, row, score, ids, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids[row], -score, question))
    question = question[order]
    first = np.searchsorted(question, question)
    order, question = (x[np.arange(len(question)) - first < k] for x in (order, question))
    return question, row[order], score[order]


def _raise(floor: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> None:
    """Rows below the ``k``-th best score are no answers any more."""
    question, _, score = found
    last = np.flatnonzero(np.searchsorted(question, question) + k - 1 == np.arange(len(question)))
    floor[question[last]] = score[last]


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale)
    return out


def _answers(candidates: DataFrame, questions: DataFrame, same: bool, k: int, scale: int) -> DataFrame:
    """The ``k`` best candidates of each question (``number``, ``id``, ``vector``, ``label``, ``low``, ``high``) with their rank."""
    sizes = candidates.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(sizes[1] or 0, 1)
    blocks = 1 + sizes[0] * width // BLOCK_COMPONENTS
    groups = 1 + questions.count() * width // GROUP_COMPONENTS
    id_type = candidates.schema["id"].dataType
    schema = T.StructType([T.StructField("number", T.LongType()), T.StructField("found_id", id_type), T.StructField("score", T.LongType())])

    def one_pair(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids = pa.chunked_array([*rows["id"].chunks, *asked["id"].chunks], rows["id"].type)
        labels = pa.chunked_array([*rows["label"].chunks, *asked["label"].chunks], rows["label"].type)
        places = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
        codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
        n = rows.num_rows
        question, row, score = search(
            _matrix(rows["vector"], width, scale),
            places[:n],
            codes[:n],
            Questions(_matrix(asked["vector"], width, scale), codes[n:], places[n:], same, asked["low"].to_numpy(), asked["high"].to_numpy(), k),
        )
        numbers = asked["number"].combine_chunks().take(pa.array(question))
        return pa.table([numbers, rows["id"].combine_chunks().take(pa.array(row)), pa.array(score.astype(np.int64))], schema.names)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))
    asked = questions.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    found = dealt.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(one_pair, schema)
    best = Window.partitionBy("number").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels below it.

    ``is_anchor`` is a condition on the columns of ``rows``. Rows without a label,
    or whose vector is null or holds a null or non-finite component, take no part.
    An anchor's positives are the ``positives`` rows of its label that score
    highest; a negative scores no more than its positive, and at least
    ``least_percent`` of it. Ties go to the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. A shorter vector counts as filled up with zeros. Rows that
    repeat an anchor's id are never its answers. No rows give no rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"), is_anchor.alias("anchor"))
    kept = stored(named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))), "hard-negatives")
    candidates = kept.select("id", "vector", "label")
    anchors = stored(kept.where("anchor").select(F.monotonically_increasing_id().alias("number"), "id", "vector", "label"), "hard-negatives")
    anything = anchors.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    best = _answers(candidates, anything, True, positives, scale).withColumnsRenamed({"found_id": "positive_id", "score": "positive_score"})
    score = F.col("positive_score")
    below = best.drop("rank").join(anchors, "number").withColumns(
        {
            "number": F.monotonically_increasing_id(),
            "low": F.ceil(score * least_percent / 100).cast("double"),
            "high": score.cast("double"),
        }
    )
    below = stored(below, "hard-negatives")
    found = _answers(candidates, below.select("number", "id", "vector", "label", "low", "high"), False, negatives, scale)
    return found.join(below.select("number", F.col("id").alias("anchor_id"), "positive_id", "positive_score"), "number").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
