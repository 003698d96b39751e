"""Exact top-k search by inner product with two cover trees.

Queries and data are both held in cover trees: every node has a centre and a
radius that covers its vectors.  The two trees are descended together.  No
pair of vectors from two nodes can score above

    centre . centre + |centre| * radius + |centre| * radius + radius * radius

so a pair of nodes is left out when that is below the worst k-th score in the
query node.  Where the trees can't be divided further, all pairs are scored
at once.

Every task builds a tree over each batch of the vectors that it reads, so
data aren't shuffled and equal vectors don't meet in one task.  Queries come
in blocks of bounded size, each of which is searched for in all data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.operators.ranking import top_k_per_group
from cumulus.sources.tables import read_table

#: Queries of one block, about.
BLOCK = 16_384
#: Vectors whose scores give the search its first bounds, about.
_FIRST = 2_000
#: Nodes of up to this many vectors aren't divided.
_LEAF = 128
#: Children cover this share of their parent's radius.
_SHRINK = 0.7


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    least_id: int
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The tree over these rows of ``vectors``.

    A node is divided among centres that lie further apart than the
    children's radius.  Vectors that are all far from each other need too
    many of them and stay undivided.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    middle = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    distance = np.sqrt(((own - middle) ** 2).sum(axis=1))
    node = Node(rows, middle, float(distance.max()), float(np.sqrt((middle**2).sum())), int(ids[rows].min()))
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    nearest, home, reach = distance, np.zeros(len(rows), dtype=np.int64), _SHRINK * node.radius
    most = max(2, int(np.sqrt(len(rows))))
    for centre in range(1, most + 1):
        if nearest.max() <= reach:
            node.children = [cover_tree(vectors, ids, rows[home == c]) for c in np.unique(home)]
            break
        away = np.sqrt(((own - own[np.argmax(nearest)]) ** 2).sum(axis=1))
        home[away < nearest] = centre
        nearest = np.minimum(nearest, away)
    return node


class Search:
    """The best ``k`` found so far for each query; ties go to smaller ids."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.worst = floor.copy()
        empty = np.zeros(0, dtype=np.int64)
        self.found = [(empty, empty)] * len(queries)

    def visit(self, q: Node, d: Node, data: np.ndarray, ids: np.ndarray) -> None:
        bound = float(q.centre @ d.centre) + q.norm * d.radius + d.norm * q.radius + q.radius * d.radius
        if bound + 1e-6 * abs(bound) + 1 < self.worst[q.rows].min():
            return
        if not q.children and not d.children:
            self._score(q.rows, d.rows, data, ids)
        elif not d.children or (q.children and q.radius > d.radius):
            for child in q.children:
                self.visit(child, d, data, ids)
        else:
            for child in sorted(d.children, key=lambda c: -float(q.centre @ c.centre)):
                self.visit(q, child, data, ids)

    def _score(self, q: np.ndarray, d: np.ndarray, data: np.ndarray, ids: np.ndarray) -> None:
        scores = self.queries[q] @ data[d].T
        at, other = np.nonzero((scores >= self.worst[q][:, None]) & (self.query_ids[q][:, None] != ids[d][None, :]))
        starts = np.searchsorted(at, np.arange(len(q) + 1))
        for i in np.unique(at).tolist():
            new = slice(starts[i], starts[i + 1])
            best, named = self.found[q[i]]
            best = np.concatenate([best, scores[i, other[new]].astype(np.int64)])
            named = np.concatenate([named, ids[d[other[new]]]])
            order = np.lexsort((named, -best))[: self.k]
            self.found[q[i]] = best[order], named[order]
            if len(order) == self.k:
                self.worst[q[i]] = max(self.worst[q[i]], best[order[-1]])


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def search_top_k(vectors: DataFrame, wanted: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the best ``k`` inner products of each wanted row.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose
    products stay below 2 ** 53.  A row isn't compared with those of its own
    ``vec_id``, nor with vectors of another length.  Rows where either column
    is null, or the vector empty, take no part; repeated rows count each.
    Fewer than ``k`` others give as many results as there are.
    """
    rows = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND size(vector) > 0")
    context = vectors.sparkSession.sparkContext
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(wanted, 1)).alias("wanted")).where("wanted > 0").orderBy("width").collect()
    results = None
    for width, n, asked in sizes:
        own = rows.where(F.size("vector") == width)
        first = own.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, _FIRST / n) * (1 << 30))).toArrow()
        sample, sample_ids = _matrix(first.column("vector").combine_chunks(), width), first.column("vec_id").to_numpy()
        blocks = -(-asked // BLOCK)
        for block in range(blocks):
            chosen = own.where(wanted & (F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block)).toArrow()
            if not len(chosen):
                continue
            queries, ids = _matrix(chosen.column("vector").combine_chunks(), width), chosen.column("vec_id").to_numpy()
            floor = np.full(len(ids), -np.inf)
            if len(sample_ids) > k:
                for at in range(0, len(ids), 1024):
                    part = slice(at, at + 1024)
                    scores = np.where(ids[part, None] == sample_ids[None, :], -np.inf, queries[part] @ sample.T)
                    floor[part] = np.partition(scores, -k, axis=1)[:, -k]
            shared = context.broadcast((queries, ids, floor))

            def search(batches: Iterator[pa.RecordBatch], shared=shared, width=width) -> Iterator[pa.RecordBatch]:
                queries, query_ids, floor = shared.value
                tree, state = cover_tree(queries, query_ids), Search(queries, query_ids, floor, k)
                for batch in batches:
                    if len(batch):
                        data, ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
                        state.visit(tree, cover_tree(data, ids), data, ids)
                counts = [len(best) for best, _ in state.found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([x[1] for x in state.found])), pa.array(np.concatenate([x[0] for x in state.found]))],
                    names=["query_id", "vec_id", "score"],
                )

            found = own.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
            results = found if results is None else results.union(found)
    if results is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return top_k_per_group(results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whole_vector(F.col("embedding")).alias("vector"))
    return search_top_k(vectors, F.col("vec_id") % 50 == 0)
