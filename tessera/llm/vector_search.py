"""Exact top-k search by inner product, with candidates eliminated by pivots.

A vector's distances to a set of pivots are worked out once.  By the triangle
inequality, the distance of a query and a candidate is at least the difference
of their distances to any pivot, so the largest such difference over all
pivots is a lower bound.  Every query visits the candidates in the order of
its own bounds until no bound is small enough for a better result.

Inner products become distances by one more coordinate, which gives all
candidates the same length; the nearest candidate then has the largest inner
product.

Each candidate belongs to the cell of its nearest pivot.  A bounded sample of
candidates gives every query a score that its results reach at least, and so
the cells that can hold one of them; the query is sent to no other cell.
Small cells are put together and large ones split, so queries and candidates
meet in blocks: every task compares one block of queries with one block of
candidates, and its memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import table

PIVOTS = 64
#: Vectors among which the pivots are chosen, and whose scores give the queries their first bound.
SAMPLE = 1024
#: Candidates and queries that one task compares.
BLOCK_ROWS, QUERY_BLOCK_ROWS = 8192, 2048
#: Candidates with similar distances to the pivots, which share a bound.
GROUP_ROWS = 128
#: What rounding may add to a distance, as a share of the lengths of both vectors.
ROUNDING = 1e-6


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other: each is the farthest from those before it."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, length: float | None = None) -> np.ndarray:
    """Distances to the pivots, of vectors that one more coordinate brings to ``length`` if it is given."""
    squares = (vectors ** 2).sum(axis=1)[:, None] if length is None else length ** 2
    return np.sqrt(np.maximum(squares - 2 * vectors @ pivots.T + (pivots ** 2).sum(axis=1), 0))


def largest_scores(queries: np.ndarray, bounds: np.ndarray, longest: float) -> np.ndarray:
    """The largest inner product of each query with candidates at least as far away as ``bounds``."""
    squares = (queries ** 2).sum(axis=1)[:, None]
    distances = np.maximum(bounds - ROUNDING * (np.sqrt(squares) + longest), 0)
    return (squares + longest ** 2 - distances ** 2) / 2 + ROUNDING ** 2 * (squares + longest ** 2)


def sure_scores(queries: np.ndarray, query_ids: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray,
                k: int) -> np.ndarray:
    """What each query's ``k`` best candidates score at least: the k-th best score within the sample."""
    if len(sample) < k:
        return np.full(len(queries), -np.inf)
    scores = queries @ sample.T
    scores[query_ids[:, None] == sample_ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, pivots: np.ndarray, longest: float,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``k`` best candidates of one block for each query, left out where they score below ``least``.

    ``longest`` is the largest length of any candidate.  Ties go to the
    smaller id.  Returns the places of the queries, the places of their
    candidates, the scores, and how many pairs were evaluated.
    """
    of_queries, of_vectors = pivot_distances(queries, pivots), pivot_distances(vectors, pivots, longest)
    by_id = np.empty(len(ids), dtype=np.int64)
    by_id[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    # Neighbours in this order have the same nearest pivot, at about the same distance.
    order = np.lexsort((of_vectors.min(axis=1), of_vectors.argmin(axis=1)))
    starts = np.arange(0, len(order), GROUP_ROWS)
    low = np.minimum.reduceat(of_vectors[order], starts, axis=0)
    high = np.maximum.reduceat(of_vectors[order], starts, axis=0)
    bounds = np.zeros((len(queries), len(starts)))
    for p in range(len(pivots)):
        at = of_queries[:, p, None]
        np.maximum(bounds, np.maximum(low[:, p] - at, at - high[:, p]), out=bounds)
    reachable = largest_scores(queries, bounds, longest)
    nearest_first = np.argsort(-reachable, axis=1, kind="stable")

    least, evaluated = least.copy(), 0
    rows, places, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    visited, step = 0, 1
    while visited < len(starts):
        due = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(due, nearest_first[:, visited:visited + step], True, axis=1)
        due &= reachable >= least[:, None]
        if not due.any():
            break
        found = [(rows, places, scores)]
        for group in np.flatnonzero(due.any(axis=0)):
            asking, members = np.flatnonzero(due[:, group]), order[starts[group]:starts[group] + GROUP_ROWS]
            products = queries[asking] @ vectors[members].T
            products[query_ids[asking, None] == ids[members]] = -np.inf
            evaluated += products.size
            row, member = np.nonzero((products >= least[asking, None]) & (products > -np.inf))
            found.append((asking[row], members[member], products[row, member]))
        rows, places, scores = (np.concatenate(part) for part in zip(*found))
        best_first = np.lexsort((by_id[places], -scores, rows))
        rows, places, scores = rows[best_first], places[best_first], scores[best_first]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == k - 1
        least[rows[last]] = scores[last]
        rows, places, scores = rows[rank < k], places[rank < k], scores[rank < k]
        visited, step = visited + step, 2 * step
    return rows, places, scores, evaluated


def shared_blocks(sizes: list[int]) -> list[int]:
    """A number for each cell: small neighbours share one until they fill a block."""
    numbers, number, filled = [], 0, 0
    for size in sizes:
        if filled and filled + size > BLOCK_ROWS:
            number, filled = number + 1, 0
        filled += size
        numbers.append(number)
    return numbers


def usable(vector_col: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes = column.map(len).to_numpy(dtype=np.int64)
    out = np.zeros((len(column), width))
    if len(column):
        out[np.arange(width) < sizes[:, None]] = np.concatenate(column.to_list())
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query row.

    Returns ``query_id``, ``rank`` (from 1), the candidate's id and ``score``.
    All rows but the query's own are candidates; ties go to the smaller id.
    Vectors that are null or hold null or non-finite components take no part.
    Shorter vectors count as if filled up with zeros.  Rows that repeat an id
    are candidates of their own, and queries that repeat one share a ranking.
    Scores are exact for components that are whole numbers, while they stay
    below 2^53.
    """
    rows = vectors.filter(usable(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(F.sqrt(length))).first()
    width, longest = width or 0, longest or 0.0
    id_type = rows.schema["id"].dataType.simpleString()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toPandas()
    sampled, sample_ids = matrix(sample["vector"], width), sample["id"].to_numpy()
    pivots = choose_pivots(sampled, PIVOTS) if len(sample) else np.zeros((1, width))

    def find_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = pivot_distances(matrix(batch["vector"], width), pivots, longest)
            yield batch.assign(cell=distances.argmin(axis=1), distance=distances.min(axis=1))

    stored = rows.select("id", "vector").mapInPandas(
        find_cells, f"id {id_type}, vector array<double>, cell int, distance double")
    # One row for each pivot at most.
    cells = stored.groupBy("cell").agg(F.count("*").alias("n"), F.min("distance").alias("low"),
                                       F.max("distance").alias("high")).orderBy("cell").toPandas()
    cells["part"] = shared_blocks(cells["n"].to_list())
    parts = cells["part"].to_numpy()

    def find_reachable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            queries = matrix(batch["vector"], width)
            least = sure_scores(queries, batch["id"].to_numpy(), sampled, sample_ids, k)
            to_pivot = pivot_distances(queries, pivots[cells["cell"]])
            bounds = np.maximum(cells["low"].to_numpy() - to_pivot, to_pivot - cells["high"].to_numpy())
            open_ = largest_scores(queries, bounds, longest) >= least[:, None]
            yield batch.assign(least=least, parts=[np.unique(parts[row]) for row in open_])

    asked = (rows.filter("is_query").select("id", "vector")
             .mapInPandas(find_reachable, f"id {id_type}, vector array<double>, least double, parts array<int>")
             .select("id", "vector", "least", F.explode("parts").alias("part")))
    asking = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}
    part_of = dict(zip(cells["cell"], cells["part"]))
    stored = stored.select("id", "vector", F.get(
        F.array(*[F.lit(part_of.get(cell)).cast("int") for cell in range(len(pivots))]), F.col("cell")).alias("part"))

    def blocks(sizes: dict[int, int], rows_a_block: int) -> Column:
        """How many blocks the rows of a part make; none for a part without rows."""
        counts = [-(-sizes.get(part, 0) // rows_a_block) for part in range(len(pivots))]
        return F.get(F.array(*[F.lit(n).cast("bigint") for n in counts]), F.col("part"))

    def each(number: Column) -> Column:
        return F.explode(F.when(number > 0, F.sequence(F.lit(1).cast("bigint"), number)))

    query_blocks = blocks(asking, QUERY_BLOCK_ROWS)
    stored_blocks = blocks(cells.groupby("part")["n"].sum().to_dict(), BLOCK_ROWS)
    asked = asked.select("id", "vector", "least", "part", (F.pmod(F.xxhash64("id", F.lit(1)), query_blocks) + 1)
                         .alias("asked"), each(stored_blocks).alias("stored"))
    stored = stored.select("id", "vector", "part", each(query_blocks).alias("asked"),
                           (F.pmod(F.xxhash64("id", F.lit(2)), stored_blocks) + 1).alias("stored"))

    def compare(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], id_col: [], "score": []})
        query_ids, ids = asked["id"].to_numpy(), stored["id"].to_numpy()
        found, places, scores, _ = search_block(
            matrix(asked["vector"], width), query_ids, asked["least"].to_numpy(), matrix(stored["vector"], width), ids,
            pivots, longest, k)
        return pd.DataFrame({"query_id": query_ids[found], id_col: ids[places], "score": scores})

    block = ["part", "asked", "stored"]
    found = (asked.groupBy(*block).cogroup(stored.groupBy(*block))
             .applyInPandas(compare, f"query_id {id_type}, {id_col} {id_type}, score double"))
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), id_col)
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, on components in whole steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = table(spark, folder, "embeddings").filter(usable("embedding")).select("vec_id", steps.alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))
