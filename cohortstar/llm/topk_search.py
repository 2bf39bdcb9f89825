"""Exact top-k inner-product search with Fagin's threshold algorithm.

Candidates and queries are dealt into blocks as large as a task can hold, so that rows
are sent as few times as possible, and each pair of blocks is searched in one task: every dimension has a list of the block's vectors
in order, the lists are read in parallel from the end that favours the query, and
the search stops once no unseen vector can beat the kth best score. The best of
each block then meet per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored

# Rows of a full block; a task holds one of each kind, some 40 MB at 64 dimensions.
CANDIDATE_BLOCK = 1 << 16
QUERY_BLOCK = 1 << 14
# Smaller tables are cut into blocks of at least this many rows to keep all cores busy.
LEAST_BLOCK = 512
FIRST_DEPTH = 8


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, row, v`` with every component floor(scale * x); ``row`` tells rows with the same id apart.

    Rows with a null id and vectors that are null or hold null or non-finite
    values are left out.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.where(F.col(id_col).isNotNull() & v.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(v, lambda x: F.rint(F.floor(x.cast("double") * scale).cast("double"))).alias("v"))
    if kept.groupBy("id").count().where("count > 1").isEmpty():
        return kept.select("id", F.col("id").alias("row"), "v")
    return stored(kept.select("id", F.monotonically_increasing_id().alias("row"), "v"), "vectors")


def exact_product(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; Python integers take over where doubles would round."""
    top = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(len(query), 1)
    if top < 2**53:
        return vectors @ query
    whole = np.array([[int(x) for x in row] for row in vectors], object).reshape(vectors.shape)
    return whole @ np.array([int(x) for x in query], object)


def threshold_search(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows of ``vectors``, ties to the smaller id, without those that ``own`` marks.

    ``order[:, d]`` lists the rows by rising value in dimension d.
    """
    n, used = len(vectors), np.flatnonzero(query)
    rising = query[used] < 0
    seen = own.copy()
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    depth, step = 0, FIRST_DEPTH
    while depth < n:
        end = min(depth + step, n)
        if len(used):
            lists = np.where(rising, order[depth:end, used], order[::-1][depth:end, used])
            new = np.unique(lists)
            bound = exact_product(vectors[lists[-1], used][None, :], query[used])[0]
        else:
            end, new, bound = n, np.arange(n), 0
        new = new[~seen[new]]
        seen[new] = True
        found = np.concatenate([found, ids[new]])
        scores = np.concatenate([scores, exact_product(vectors[new], query)])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
        if len(found) == k and scores[-1] > bound:
            break
        depth, step = end, step * 2
    return found, scores


def _search(k: int):
    def run(_, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return flat.reshape(table.num_rows, -1)

        rows = []
        if candidates.num_rows and queries.num_rows:
            vectors, ids, row = matrix(candidates), candidates.column("id").to_numpy(), candidates.column("row").to_numpy()
            order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
            for own_id, own, query in zip(queries.column("id").to_pylist(), queries.column("row").to_pylist(), matrix(queries), strict=True):
                found, scores = threshold_search(vectors, ids, order, query, row == own, k)
                rows += [(own_id, own, int(i), int(s)) for i, s in zip(found, scores, strict=True)]
        parts = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.table([pa.array(x, pa.int64()) for x in parts], ["query_id", "query_row", "vec_id", "score"])

    return run


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best candidates but its own row, ties to the smaller id.

    Both inputs come from one `whole_vectors`: an ``id``, a unique ``row`` and a vector
    ``v`` of whole numbers; only vectors of equal length are compared. All candidates are
    returned where there are fewer than k. Queries that share an id have a list each.
    """
    cores = candidates.sparkSession.sparkContext.defaultParallelism

    def blocks(df: DataFrame, size: int, wanted: int) -> int:
        n = df.count()
        return max(1, -(-n // size), min(wanted, n // LEAST_BLOCK))

    across, down = blocks(candidates, CANDIDATE_BLOCK, 2 * cores), blocks(queries, QUERY_BLOCK, 1)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.select("id", "row", "v", F.size("v").alias("width"), F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    keys = ["width", "a", "b"]
    found = (dealt(candidates, "a", across, "b", down).groupBy(*keys)
             .cogroup(dealt(queries, "b", down, "a", across).groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, query_row long, vec_id long, score long"))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
