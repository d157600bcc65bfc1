"""Exact top-k search by inner product as a Voronoi join.

Pivots part the vectors into cells. Summaries of the cells, bounded by the number of
pivots, tell for each cell of queries how high its k-th best score is at least, and
from what distance to its own pivot a candidate could reach that. Only such candidates
are copied to the queries' cell. Crowded cells are split into blocks of queries and, by
the number of candidates that can reach them, into slices; every block of a cell meets
each of its slices, and their best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize, read_table

QUERIES_PER_CELL, CANDIDATES_PER_SLICE, LEAST_PIVOTS, MOST_PIVOTS = 1024, 16_384, 8, 256


def scaled_integers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold null or non-finite ones."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; whole numbers below 2^53 are exact as doubles."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k best scores of each query, without its own row; ``ids`` ascend, so ties go to smaller ids."""
    count = len(ids)
    rows, columns = [], []
    for i, query in enumerate(queries):
        row = scores[i]
        if count > 4 * k:
            # All that reach the k + 1-th score: the query's own row may be among them.
            among = np.flatnonzero(row >= np.partition(row, count - k - 1)[count - k - 1])
        else:
            among = np.arange(count)
        among = among[ids[among] != query]
        among = among[np.argsort(-row[among], kind="stable")[:k]]
        rows.append(np.full(len(among), i))
        columns.append(among)
    return np.concatenate(rows), np.concatenate(columns)


def spread(ids: pa.Array) -> np.ndarray:
    """Numbers from 0 on that are even over any divisor, whatever step the ids have."""
    return (ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best rows for each query row.

    ``vectors`` has ``vec_id`` and ``vector`` with whole numbers. Rows without an id or a vector
    take no part; shorter vectors are filled up with zeros. Repeated rows count once, and of
    several vectors with one id the greatest, compared by component, stands for it. A query's own row is no
    candidate, ties go to the smaller ``vec_id``, and with fewer candidates all are returned.
    Without queries there are no rows.
    """
    usable = vectors.where("vector IS NOT NULL AND vec_id IS NOT NULL").select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = materialize(usable.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    pivots_wanted = min(MOST_PIVOTS, LEAST_PIVOTS + rows.where("is_query").count() // QUERIES_PER_CELL)
    pivots = matrix(pa.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots_wanted).collect()], pa.list_(pa.int64()))).astype(float)
    count = len(pivots)

    def nearest(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = matrix(vectors, pivots.shape[1]).astype(float)
        known = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
        distances = np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in known], axis=1)
        cell = distances.argmin(axis=1)
        return points, cell, distances[np.arange(len(cell)), cell]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, cells, distances = nearest(batch["vector"])
            asks, out = batch["is_query"].to_numpy(zero_copy_only=False), []
            rings = np.floor(np.log2(distances + 1) * 8).astype(np.int64)
            for cell, ring in np.unique(np.stack([cells, rings]), axis=1).T.tolist():
                here = (cells == cell) & (rings == ring)
                out.append((False, cell, ring, int(here.sum()), 0.0, float(distances[here].max()), 0.0))
            for cell in np.unique(cells[asks]).tolist():
                own = points[asks & (cells == cell)]
                dots = own[:, : pivots.shape[1]] @ pivots.T
                longest = float(np.sqrt((own**2).sum(axis=1)).max())
                out += [(True, cell, j, len(own), float(dots[:, j].min()), float(dots[:, j].max()), longest) for j in range(count)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["asks", "cell", "other", "rows", "low", "high", "longest"])

    parts = rows.select("vector", "is_query").mapInArrow(summarize, "asks boolean, cell long, other long, rows long, low double, high double, longest double")
    summary = parts.groupBy("asks", "cell", "other").agg(F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("longest").alias("longest")).collect()
    rings = [r for r in summary if not r.asks]
    # From which distance to its pivot a candidate of cell j can matter to the queries of cell i.
    needed, blocks, slices = np.full((count, count), np.inf), np.zeros(count, np.int64), np.ones(count, np.int64)
    for i in {r.cell for r in summary if r.asks}:
        own = {r.other: r for r in summary if r.asks and r.cell == i}
        longest = max(own[0].longest, 1e-9)
        sure = sorted(((own[r.cell].low - longest * r.high, r.rows) for r in rings), reverse=True)
        held, reached = 0, -np.inf
        for low, number in sure:
            held += number
            if held > k:  # one of them may be the query itself
                reached = low
                break
        slack = 1e-6 * (1 + abs(reached)) if np.isfinite(reached) else 0
        needed[i] = [(reached - slack - own[j].high) / longest - 1e-6 for j in range(count)]
        blocks[i] = -(-own[0].rows // QUERIES_PER_CELL)
        slices[i] = max(1, -(-sum(r.rows for r in rings if r.high >= needed[i, r.cell]) // CANDIDATES_PER_SLICE))
    # Meeting places of a cell: for each of its blocks, one with each of its slices.
    offsets = np.cumsum(blocks * slices) - blocks * slices

    @F.arrow_udf("array<long>")
    def query_cells(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        cells = nearest(vectors)[1]
        first = offsets[cells] + spread(ids) % np.maximum(blocks[cells], 1) * slices[cells]
        return pa.array([np.arange(a, a + n) for a, n in zip(first, slices[cells], strict=True)], pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def candidate_cells(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        _, cells, distances = nearest(vectors)
        reaches, pieces = distances[:, None] >= needed[:, cells].T, spread(ids)[:, None] % slices
        to = [offsets[i] + np.arange(blocks[i]) * slices[i] for i in range(count)]
        return pa.array([np.concatenate([to[i] + p[i] for i in np.flatnonzero(r)] or [to[0][:0]]) for r, p in zip(reaches, pieces, strict=True)], pa.list_(pa.int64()))

    def solve(asks: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asks.num_rows or not candidates.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        candidates = candidates.sort_by("vec_id")
        queries, ids = asks["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        scores = products(matrix(asks["vector"].combine_chunks()), matrix(candidates["vector"].combine_chunks()))
        row, column = best(queries, ids, scores, k)
        return pa.table([queries[row], ids[column], scores[row, column]], names=names)

    asks = rows.where("is_query").select("vec_id", "vector", F.explode(query_cells("vec_id", "vector")).alias("meet"))
    candidates = rows.select("vec_id", "vector", F.explode(candidate_cells("vec_id", "vector")).alias("meet"))
    found = asks.groupBy("meet").cogroup(candidates.groupBy("meet")).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    table = read_table(spark, sf_dir, "embeddings")
    return top_k(table.select("vec_id", scaled_integers(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0, 20)
