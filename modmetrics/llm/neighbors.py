"""Exact top-k inner-product search by a Voronoi join.

Vectors are grouped into cells around pivots.  A query first searches its own
cell, which gives it a score that its k-th best neighbour reaches at least.
From a cell's pivot ``p`` and radius ``r`` follows that no vector in it scores
above ``q.p + |q| r``; only cells that can beat or tie the known score receive
the query.  Each cell is solved locally, in blocks of bounded size, so neither
a crowded cell nor many queries have to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import checkpointed

HITS = "query_id long, vec_id long, score long"


def as_matrix(vectors, width: int | None = None) -> np.ndarray:
    """Rows of whole numbers; missing trailing components are 0."""
    rows = [np.asarray(v, dtype=np.int64) for v in vectors]
    width = max([width or 0, *map(len, rows)])
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products: by floating point where all sums fit its 53 bits, else in 64-bit integers."""
    limit = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if limit < 2**52:
        return np.rint(a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def block_top_k(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of ``data`` for each query, ties to the smaller id."""
    data = data.sort_values("vec_id")
    ids = data["vec_id"].to_numpy()
    width = max(map(len, [*queries["vector"], *data["vector"]]))
    scores = inner_products(as_matrix(queries["vector"], width), as_matrix(data["vector"], width))
    own = queries["vec_id"].to_numpy()[:, None] == ids[None, :]
    scores_of, ids_of, queries_of = [], [], []
    for query, row, excluded in zip(queries["vec_id"], scores, own, strict=True):
        allowed = np.flatnonzero(~excluded)
        values = row[allowed]
        if len(values) > k:
            least = np.partition(values, len(values) - k)[len(values) - k]
            above = np.flatnonzero(values > least)
            chosen = np.concatenate([above, np.flatnonzero(values == least)[: k - len(above)]])
        else:
            chosen = np.arange(len(values))
        scores_of.append(values[chosen])
        ids_of.append(ids[allowed[chosen]])
        queries_of.append(np.full(len(chosen), query))
    return pd.DataFrame(
        {"query_id": np.concatenate(queries_of), "vec_id": np.concatenate(ids_of), "score": np.concatenate(scores_of)}
    )


def search_cells(queries: DataFrame, data: DataFrame, blocks: dict[int, int], chunks: int, k: int) -> DataFrame:
    """Top-k hits of each query in each cell it names, solved per block of the cell.

    A cell's data is divided into ``blocks[cell]`` blocks and the queries into
    ``chunks``; every pair of the two is one group of bounded size.
    """
    count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    spread = queries.select(
        "vec_id",
        "vector",
        "cell",
        F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"),
        F.explode(F.sequence(F.lit(0), count[F.col("cell")] - 1)).alias("block"),
    )
    parts = data.select(
        "vec_id",
        "vector",
        "cell",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"),
        F.pmod(F.xxhash64("vec_id"), count[F.col("cell")]).cast("int").alias("block"),
    )
    keys = ["cell", "block", "chunk"]

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return block_top_k(left, right, k)

    return spread.groupBy(*keys).cogroup(parts.groupBy(*keys)).applyInPandas(solve, HITS)


def best_hits(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    pivots: int = 64,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Components are turned into ``floor(scale * x)`` first, so scores are exact
    whole numbers; ties go to the smaller id.  Queries are the rows for which
    ``is_query`` holds; rows with a query's own id are not its neighbours.  With
    fewer than ``k`` candidates all are returned.

    Null vectors, vectors with a null or non-finite component and null ids take
    no part.  Shorter vectors count as if they ended in zeros.  A repeated row
    is a candidate as often as it occurs, and one query.  An empty table gives
    no rows.  Only the named columns and those of ``is_query`` are read.

    ``pivots`` bounds the number of cells (and what the driver keeps of them),
    ``block_rows`` the rows of a block.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
    )
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(pivots).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centers = as_matrix(r["vector"] for r in sample).astype(np.float64)

    def to_centers(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        width = max(centers.shape[1], *map(len, frame["vector"]))
        points = as_matrix(frame["vector"], width).astype(np.float64)
        return points, np.pad(centers, ((0, 0), (0, width - centers.shape[1])))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                points, around = to_centers(frame)
                squares = (points**2).sum(1)[:, None] - 2 * points @ around.T + (around**2).sum(1)[None, :]
                cell = squares.argmin(1)
                yield frame.assign(cell=cell.astype("int32"), distance=np.linalg.norm(points - around[cell], axis=1))

    kinds = "vec_id long, vector array<long>, is_query boolean"
    data = checkpointed(rows.mapInPandas(assign, f"{kinds}, cell int, distance double"))
    cells = {r["cell"]: r for r in data.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("r")).collect()}
    blocks = {cell: -(-r["n"] // block_rows) for cell, r in cells.items()}
    queries = data.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "vector", "cell")
    queries = checkpointed(queries)
    chunks = max(1, -(-queries.count() // block_rows))
    own = checkpointed(best_hits(search_cells(queries, data, blocks, chunks, k), k))
    reached = own.where(F.col("rank") == k).select(F.col("query_id").alias("of"), F.col("score").alias("reached"))

    def reachable(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(sorted(cells))
        radius = np.array([cells[c]["r"] for c in names])
        for frame in frames:
            if len(frame):
                points, around = to_centers(frame)
                length = np.linalg.norm(points, axis=1)[:, None]
                limit = points @ around[names].T + length * radius[None, :]
                limit += 1e-6 * (1 + length * (radius + np.linalg.norm(around[names], axis=1))[None, :])
                known = frame["reached"].to_numpy(dtype=float, na_value=-np.inf)[:, None]
                needed = (limit >= known) & (names[None, :] != frame["cell"].to_numpy()[:, None])
                yield frame[["vec_id", "vector"]].assign(cells=[names[n].tolist() for n in needed])

    others = (
        queries.join(reached, F.col("vec_id") == F.col("of"), "left")
        .select("vec_id", "vector", "cell", F.col("reached").cast("double"))
        .mapInPandas(reachable, "vec_id long, vector array<long>, cells array<int>")
        .select("vec_id", "vector", F.explode("cells").alias("cell"))
    )
    hits = search_cells(others, data, blocks, chunks, k).unionByName(own.drop("rank"))
    return best_hits(hits, k).select("query_id", "rank", "vec_id", "score")
