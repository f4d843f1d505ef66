"""Approximate nearest neighbours by an inverted multi-index.

Both halves of the vectors are quantised separately, so ``CENTROIDS``
centroids per half span ``CENTROIDS ** 2`` cells.  A query walks the cells in
the order of their summed inner products, taken from a heap, until they hold
the wanted share of all vectors, and the vectors of those cells are compared
exactly.  Cells are laid out on shelves of bounded size, large cells over
several, and queries meet shelves in blocks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

CENTROIDS = 32
#: Vectors on which the centroids are fitted at most.
TRAINING_ROWS = 20_000
#: Vectors compared with each query at least, or all there are.
LEAST_COMPARED = 1_000
SHELF_ROWS = 20_000
QUERY_BLOCK = 1_000


def centroids(x: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows of ``x``."""
    centre = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(x, centre)
        for k in np.unique(own):
            centre[k] = x[own == k].mean(axis=0)
    return centre


def nearest(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return (x @ centre.T - 0.5 * (centre * centre).sum(axis=1)).argmax(axis=1)


def walk(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells in falling order of ``left[i] + right[j]`` until they hold ``wanted`` vectors."""
    a, b = np.argsort(-left), np.argsort(-right)
    u, v = left[a].tolist(), right[b].tolist()
    heap, cells, held = [(-u[0] - v[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(v) + int(b[j])
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        if j + 1 < len(v):
            heapq.heappush(heap, (-u[i] - v[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(u):
            heapq.heappush(heap, (-u[i + 1] - v[0], i + 1, 0))
    return cells


def best_matches(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows of each query's cells with the largest inner products, ties to the smaller id."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if not len(queries) or not len(rows):
        return empty
    rows = rows.sort_values("cell")
    ids, x, q = rows["vec_id"].to_numpy(), np.stack(rows["v"]), np.stack(queries["v"])
    scores = np.full((len(q), len(x)), -np.inf)
    cells, first = np.unique(rows["cell"], return_index=True)
    probed = np.zeros((len(q), int(cells[-1]) + 1), bool)
    for i, own in enumerate(queries["cells"]):
        probed[i, own[own <= cells[-1]]] = True
    for cell, start, end in zip(cells, first, [*first[1:], len(x)]):
        asking = np.flatnonzero(probed[:, cell])
        scores[asking, start:end] = q[asking] @ x[start:end].T
    scores[queries["query_id"].to_numpy()[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(x) > k else np.full(len(q), -np.inf)
    # A matrix product may round equal vectors differently, so near ties stay in and are scored again one by one.
    near = (scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) if len(x) > k else scores > -np.inf
    i, j = np.nonzero(near & (scores > -np.inf))
    out = pd.DataFrame({"query_id": queries["query_id"].to_numpy()[i], "vec_id": ids[j], "score": np.einsum("ij,ij->i", q[i], x[j])})
    return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.6, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product) of the ``k`` nearest rows found.

    ``share`` of all vectors is compared with each query: more finds more of
    the true neighbours.  Vectors that have little structure need a large
    share.  Rows with a NULL id, and vectors that are NULL, all zero, of
    another length than most, or hold NULL or non-finite numbers take no
    part.  Repeated ids are separate candidates, but never of their own id.
    """
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    schema = "query_id long, rank int, vec_id long, score double"
    length = rows.agg(F.mode(F.size("v"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("v") == length)
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select(F.col("v").cast("array<float>")).toLocalIterator()], dtype=float)
    half = max(1, length // 2)
    left, right = centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS)

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        x = np.stack(v) if len(v) else np.empty((0, length))
        return pd.Series(nearest(x[:, :half], left) * len(right) + nearest(x[:, half:], right), dtype="int32")

    index = materialize(rows.withColumn("cell", cell_of("v")), "multi-index")
    counts = np.zeros(len(left) * len(right), np.int64)
    for r in index.groupBy("cell").count().collect():  # a row per cell
        counts[r["cell"]] = r["count"]
    before = np.concatenate([[0], np.cumsum(counts)])
    wanted = max(int(np.ceil(share * counts.sum())), LEAST_COMPARED) + 1

    @F.pandas_udf("array<int>")
    def probes(v: pd.Series) -> pd.Series:
        x = np.stack(v) if len(v) else np.empty((0, length))
        return pd.Series([walk(a, b, counts, wanted) for a, b in zip(x[:, :half] @ left.T, x[:, half:] @ right.T)])

    @F.pandas_udf("array<int>")
    def shelves(cells: pd.Series) -> pd.Series:
        return pd.Series([np.unique(np.concatenate([np.arange(before[c] // SHELF_ROWS, (before[c + 1] - 1) // SHELF_ROWS + 1) for c in own])) for own in cells])

    blocks = max(1, -(-index.filter("asks").count() // QUERY_BLOCK))
    asked = index.filter("asks").select(F.col("vec_id").alias("query_id"), "v", probes("v").alias("cells"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.withColumn("shelf", F.explode(shelves("cells")))
    offset, held = (F.element_at(F.lit(a.tolist()), F.col("cell") + 1) for a in (before[:-1], np.maximum(counts, 1)))
    place = F.floor((offset + F.pmod(F.xxhash64("vec_id"), held)) / SHELF_ROWS).cast("int")
    stored = index.select("vec_id", "v", "cell", place.alias("shelf"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = asked.groupBy("shelf", "block").cogroup(stored.groupBy("shelf", "block")).applyInPandas(lambda q, x: best_matches(q, x, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
