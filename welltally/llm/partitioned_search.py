"""Nearest vectors by cosine, through learned partitions.

A sample's neighbour graph is cut into parts of equal size that keep neighbours
together, and a small classifier learns to tell a vector's part. Every row is
stored under its most probable part; a query visits as many of its most
probable parts as the sample needed for the wanted recall, and all rows there
are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltally.llm.softmax import SoftmaxClassifier
from welltally.session import materialize

FIT_ROWS = 8192
N_PARTS = 16
GRAPH_NEIGHBOURS = 10
WANTED_RECALL = 0.97
BLOCK_ROWS = 8192


def neighbour_graph(units: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Indices of each row's ``k`` nearest other rows."""
    out = []
    for a in range(0, len(units), 256):
        near = units[a : a + 256] @ units.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out.append(np.argpartition(-near, k, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, n_parts: int, rounds: int = 12) -> np.ndarray:
    """Part of each node: equal sizes at first (in the order in which a walk
    over the graph meets the nodes), then nodes move to where most of their
    neighbours are, as long as that part has room."""
    n = len(graph)
    seen, order = np.zeros(n, bool), []
    for start in range(n):
        todo = [] if seen[start] else [start]
        seen[start] = True
        while todo:
            node = todo.pop()
            order.append(node)
            new = [x for x in graph[node].tolist() if not seen[x]]
            seen[new] = True
            todo.extend(new)
    part = np.empty(n, np.int64)
    part[order] = np.arange(n) * n_parts // n
    sizes, room = np.bincount(part, minlength=n_parts), int(np.ceil(1.1 * n / n_parts))
    linked = [[] for _ in range(n)]
    for a, row in enumerate(graph.tolist()):
        for b in row:
            linked[a].append(b)
            linked[b].append(a)
    for _ in range(rounds):
        moved = 0
        for node in range(n):
            votes = np.bincount(part[linked[node]], minlength=n_parts)
            votes[sizes >= room] = -1
            best, own = int(votes.argmax()), part[node]
            if best != own and votes[best] > np.count_nonzero(part[linked[node]] == own):
                part[node] = best
                sizes[own] -= 1
                sizes[best] += 1
                moved += 1
        if not moved:
            break
    return part


class Router:
    """Tells the parts of vectors; ``n_visited`` parts hold the wanted share of neighbours."""

    def __init__(self, vectors: np.ndarray, n_parts: int = N_PARTS, wanted_recall: float = WANTED_RECALL):
        units = unit(vectors)
        self.n_parts = n_parts if len(units) > 20 * n_parts else 1
        self.n_visited, self.model = 1, None
        if self.n_parts == 1:
            return
        graph = neighbour_graph(units)
        part = balanced_parts(graph, self.n_parts)
        votes = np.eye(self.n_parts)[part] + np.eye(self.n_parts)[part[graph]].mean(axis=1)
        self.model = SoftmaxClassifier(units, votes / 2, hidden=128, steps=1500)
        ranked = self.ranked(units)
        place = np.argsort(ranked, axis=1)
        at = place[np.arange(len(units))[:, None], ranked[graph, 0]]
        found = np.cumsum(np.bincount(at.ravel(), minlength=self.n_parts)) / at.size
        self.n_visited = int(np.searchsorted(found, wanted_recall)) + 1

    def ranked(self, units: np.ndarray) -> np.ndarray:
        """Each vector's parts, most probable first."""
        if self.model is None:
            return np.zeros((len(units), 1), np.int64)
        return np.argsort(-self.model.probabilities(units), axis=1, kind="stable")


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def matrix(column) -> np.ndarray:
    """A column of equally long lists as doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): vectors with finite components, not all zero, of the usual length.
    Of rows that share an id, one is used."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    rows = materialize(rows.groupBy("id").agg(F.min("v").alias("v")), "vectors")
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual.n if usual else 0))


def best_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``rows`` to each query, ties to the smaller id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        q, v = matrix(queries["v"]), matrix(rows["v"])
        query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        q_size, v_size = np.sqrt((q**2).sum(axis=1)), np.sqrt((v**2).sum(axis=1))
        for a in range(0, len(q), 256):
            near = (q[a : a + 256] / q_size[a : a + 256, None]) @ (v / v_size[:, None]).T
            near[query_ids[a : a + 256, None] == ids] = -np.inf
            least = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            for i, (row, low) in enumerate(zip(near, least, strict=True), a):
                # Matrix products round differently by position; equal vectors must tie.
                at = np.flatnonzero((row >= low - 1e-9) & (row > -np.inf))
                score = (v[at] * q[i]).sum(axis=1) / (v_size[at] * q_size[i])
                first = np.lexsort((ids[at], -score))[:k]
                out["query_id"] += [query_ids[i]] * len(first)
                out["vec_id"] += ids[at][first].tolist()
                out["score"] += score[first].tolist()
    return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest(
    vectors: DataFrame,
    is_query,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_parts: int = N_PARTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest other rows found for
    each row for which ``is_query(id)`` holds, by cosine in double precision.

    The router is fitted on at most ``FIT_ROWS`` rows, chosen by the hash of
    their id; every row is indexed. Vectors that are null, zero or not finite
    take no part. Parts with many rows or queries are compared block by block.
    """
    rows = usable(vectors, id_col, vector_col)
    sample = rows.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("v").toArrow()
    router = Router(matrix(sample["v"]) if sample.num_rows else np.ones((0, 1)), n_parts)

    @F.arrow_udf("array<int>")
    def parts(v: pa.Array) -> pa.Array:
        ranked = router.ranked(unit(matrix(v)))[:, : router.n_visited].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * ranked.shape[1]), pa.array(ranked.ravel()))

    placed = materialize(rows.withColumns({"parts": parts("v"), "is_query": is_query(F.col("id"))}), "placed-vectors")
    stored = placed.select("id", "v", F.col("parts")[0].alias("part"))
    asked = placed.where("is_query").select("id", "v", F.explode("parts").alias("part"))
    blocks = {
        name: {r.part: 1 + r["count"] // block_rows for r in table.groupBy("part").count().collect()}  # one row per part
        for name, table in (("rows", stored), ("queries", asked))
    }

    def number_of(name):
        return F.create_map(*(F.lit(int(x)) for i in range(router.n_parts) for x in (i, blocks[name].get(i, 1))))[F.col("part")]

    def block(name):
        return F.pmod(F.xxhash64("id"), number_of(name)).cast("int")

    def every(name):
        return F.explode(F.sequence(F.lit(0), (number_of(name) - 1).cast("int")))

    key = ["part", "row_block", "query_block"]
    stored = stored.withColumn("row_block", block("rows")).withColumn("query_block", every("queries"))
    asked = asked.withColumn("query_block", block("queries")).withColumn("row_block", every("rows"))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return best_in_block(queries, rows, k)

    found = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
