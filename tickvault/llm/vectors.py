"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under a leaf. A query
visits leaves best-bin-first: a priority queue always opens the branch whose centre
is nearest. How many leaves queries visit is calibrated: calibration queries are
compared with all vectors, and visits widen until their true neighbours lie in
visited leaves often enough. A query whose leaves hold too few vectors goes on.

Leaves and their queries meet in blocks of bounded size, so a leaf that holds a
third of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workers import ship_with_job
from .tables import stage

ship_with_job(__name__)

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_ROWS = 400
CALIBRATION_QUERIES = 200
RECALL = 0.97
#: Vectors, and queries, that meet in one task.
BLOCK_VECTORS = 50_000
BLOCK_QUERIES = 2_000
SEED = 7


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(axis=1)
        for j in range(k):
            if (near == j).any():
                mean = x[near == j].mean(axis=0)
                centres[j] = mean / max(np.linalg.norm(mean), 1e-12)
    return centres


def build_tree(x: np.ndarray) -> list[tuple[np.ndarray, list[int]]]:
    """Nodes as (centres, children); a negative child -1 - n is leaf n. Node 0 is the root."""
    rng = np.random.default_rng(SEED)
    nodes: list = []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > LEAF_ROWS:
            centres = _k_means(rows, BRANCHES, rng)
            near = (rows @ centres.T).argmax(axis=1)
            filled = [j for j in range(BRANCHES) if (near == j).any()]
            if len(filled) > 1:
                at = len(nodes)
                nodes.append(None)
                nodes[at] = (centres[filled], [grow(rows[near == j]) for j in filled])
                return at
        leaves += 1
        return -leaves

    if grow(x) < 0:
        return [(np.zeros((1, x.shape[1])), [-1])]
    return nodes


def leaves_of(x: np.ndarray, nodes) -> np.ndarray:
    """The leaf of each unit vector, always following the nearest centre."""
    leaf = np.zeros(len(x), dtype=np.int64)
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        centres, children = nodes[node]
        near = (x[rows] @ centres.T).argmax(axis=1)
        for j, child in enumerate(children):
            own = rows[near == j]
            if child < 0:
                leaf[own] = -1 - child
            elif len(own):
                waiting.append((child, own))
    return leaf


def visiting_order(q: np.ndarray, nodes, visits: int, others: dict[int, int] | None = None, k: int = 0) -> list[int]:
    """The first ``visits`` leaves of a best-bin-first traversal, and more until ``others`` of these add up to ``k``."""
    queue, order, held = [(0.0, 0)], [], 0
    while queue and (len(order) < visits or held < k):
        _, node = heapq.heappop(queue)
        if node < 0:
            order.append(-1 - node)
            held += others.get(-1 - node, 0) if others else 0
            continue
        centres, children = nodes[node]
        for near, child in zip(centres @ q, children):
            heapq.heappush(queue, (-float(near), child))
    return order


def _matrix(column) -> np.ndarray:
    """List vectors of one length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _file_batches(tree):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                leaf = leaves_of(_unit(_matrix(batch.column("v"))), tree.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["id", "v", "leaf"])

    return run


def _visit_batches(tree, visits: int, others: dict[int, int], k: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                orders = [visiting_order(q, tree.value, visits, others, k) for q in _unit(_matrix(batch.column("v")))]
                rows = np.repeat(np.arange(len(orders)), [len(o) for o in orders])
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.array(np.concatenate(orders), pa.int64())], names=["id", "v", "leaf"]
                )

    return run


def _nearest(q_ids, queries, ids, x, k):
    """Exact cosines of each query's ``k`` best rows; ties go to the smaller id."""
    norms = np.sqrt(np.einsum("ij,ij->i", x, x))
    coarse = (_unit(queries) @ x.T) / norms
    found = []
    for i, (q_id, q) in enumerate(zip(q_ids, queries)):
        scores = coarse[i]
        scores[ids == q_id] = -np.inf
        n = min(k, int((scores > -np.inf).sum()))
        if not n:
            continue
        # Products in blocks round differently from row to row: all rows near the
        # limit are scored again one by one, so equal vectors tie exactly.
        limit = np.partition(scores, -n)[-n]
        close = np.flatnonzero(scores >= limit - 1e-9)
        exact = (x[close] * q).sum(axis=1) / (norms[close] * np.sqrt((q * q).sum()))
        best = np.lexsort((ids[close], -exact))[:n]
        found.append((np.full(len(best), q_id), ids[close][best], exact[best]))
    return found


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _table(found) -> dict:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return {f.name: pa.array(c, f.type) for f, c in zip(_FOUND, columns)}


def _join_blocks(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            x, ids = _matrix(vectors.column("v").combine_chunks()), vectors.column("id").to_numpy()
            q, q_ids = _matrix(queries.column("v").combine_chunks()), queries.column("id").to_numpy()
            for at in range(0, len(q), 256):
                found += _nearest(q_ids[at : at + 256], q[at : at + 256], ids, x, k)
        return pa.table(_table(found), schema=_FOUND)

    return run


def _scan_batches(queries, k: int):
    """Exact neighbours of a few broadcast queries within each batch."""

    def run(batches):
        q_ids, q = queries.value
        for batch in batches:
            if batch.num_rows:
                found = _nearest(q_ids, q, batch.column("id").to_numpy(), _matrix(batch.column("v")), k)
                yield pa.RecordBatch.from_pydict(_table(found), schema=_FOUND)

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's rows; each task sends at most a few rows per query here."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    best = found.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("_best"))
    return best.select("query_id", F.posexplode("_best").alias("_at", "_n")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), "_n.vec_id", "_n.score"
    )


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("v")
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, by cosine.

    A query never finds rows with its own id. Ties go to the smaller id; fewer than
    ``k`` candidates give fewer rows. Vectors that are null, empty, zero or hold null
    or non-finite components take no part, nor do those of another length than most.
    An empty table gives an empty result. Other columns are not read.
    """
    spark = vectors.sparkSession
    sc = spark.sparkContext
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0].n if lengths else 0
    rows, asked = rows.where(F.size("v") == length), asked.where(F.size("v") == length)
    by_hash = lambda df, n: df.orderBy(F.xxhash64("id", "v")).limit(n).toArrow()
    sample = by_hash(rows, SAMPLE_ROWS)
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    nodes = build_tree(_unit(_matrix(sample.column("v").combine_chunks())))
    tree = sc.broadcast(nodes)
    filed = stage(rows.mapInArrow(_file_batches(tree), "id long, v array<double>, leaf long"), "filed-vectors")
    visits = _calibrated_visits(filed, by_hash(asked, CALIBRATION_QUERIES), nodes, k, recall)

    # The sample bounds the number of leaves, so their sizes fit in the plan.
    sizes = filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    sizes = stage(sizes, "leaf-sizes")
    n_rows = F.broadcast(sizes.select("leaf", "n_rows"))
    # One id of each leaf may be the query's own.
    others = {r.leaf: r.n_ids - 1 for r in sizes.collect()}
    visiting = asked.mapInArrow(_visit_batches(tree, visits, others, k), "id long, v array<double>, leaf long")
    visiting = stage(visiting, "visiting-queries")
    n_asked = F.broadcast(visiting.groupBy("leaf").agg(F.count(F.lit(1)).alias("n_asked")))
    blocks = n_rows.join(n_asked, "leaf").select(
        "leaf", F.ceil(F.col("n_rows") / BLOCK_VECTORS).alias("v_blocks"), F.ceil(F.col("n_asked") / BLOCK_QUERIES).alias("q_blocks")
    )
    blocks = F.broadcast(stage(blocks, "leaf-blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    left = filed.join(blocks, "leaf").select("id", "v", "leaf", own("v_blocks").alias("vb"), every("q_blocks").alias("qb"))
    right = visiting.join(blocks, "leaf").select("id", "v", "leaf", own("q_blocks").alias("qb"), every("v_blocks").alias("vb"))
    keys = ["leaf", "vb", "qb"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_join_blocks(k), "query_id long, vec_id long, score double")
    return _best(found, k)


def _calibrated_visits(filed: DataFrame, queries: pa.Table, nodes, k: int, recall: float) -> int:
    """Leaf visits after which at least ``recall`` of the calibration queries' true neighbours are found."""
    n_leaves = sum(child < 0 for _, children in nodes for child in children)
    if not queries.num_rows:
        return 1
    q_ids, q = queries.column("id").to_numpy(), _matrix(queries.column("v").combine_chunks())
    asked = filed.sparkSession.sparkContext.broadcast((q_ids, q))
    near = filed.select("id", "v").mapInArrow(_scan_batches(asked, k), "query_id long, vec_id long, score double")
    truth = _best(near, k).join(filed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").select("query_id", "leaf").collect()
    place = {
        q_id: {leaf: i for i, leaf in enumerate(visiting_order(v, nodes, n_leaves), 1)} for q_id, v in zip(q_ids.tolist(), _unit(q))
    }
    needed = sorted(place[r.query_id][r.leaf] for r in truth)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)] if needed else 1
