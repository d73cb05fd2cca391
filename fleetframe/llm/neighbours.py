"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope locality-sensitive hashing (LSH).

Every vector is hashed into each table. A query probes several buckets per table, retrieves candidates
by joining on the bucket, and ranks them by exact distance. The number of probes is tuned
empirically: ground truth for a sample of queries is computed by brute force, and the probe count is
increased until it reaches the target recall. Skewed buckets are split into a grid of bounded-size cells,
and a heavily duplicated vector costs a query no more than one with only a few duplicates.

Vectors are dropped if they are null, empty or all zero, contain null or non-finite components, differ from
the most common dimension, or have no id. Ids are integers. Rows are deduplicated by id, keeping
the greatest vector when they differ. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.llm.batches import repartition_and_sort, groups, map_batches
from fleetframe.llm.frames import bounded_sample, column, checkpoint_and_cleanup
from fleetframe.llm.polytopes import PolytopeHash
from fleetframe.operators.ordered import get_last_per_group
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import staged

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEYS = ("bucket", "row_part", "query_part")
_QUERY_BATCH_SIZE = 32


class ProbeTuning(NamedTuple):
    """The number of buckets to probe per table, and the resulting recall on a sample of queries."""

    probes: int
    recall: float


class NeighbourIndex:
    """An LSH index that stores all valid ``vectors`` with their bucket in each of ``tables`` hash tables.

    The hash is centred on at most ``max_sample`` vectors, and has enough buckets for about ``bucket_rows``
    vectors in each. A task compares about ``cell_rows`` vectors with as many queries at a time.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 12,
        bucket_rows: int = 256,
        cell_rows: int = 1024,
        max_sample: int = 1024,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ):
        self._columns = (id_col, vector_col)
        self._cell_rows = cell_rows
        with staged(_select_valid_vectors(vectors, *self._columns)) as staged_df:
            length_counts_df = staged_df.groupBy(
                F.size("vector").alias("length")
            ).count()
            self._length, count = length_counts_df.orderBy(
                F.desc("count"), "length"
            ).first() or (1, 0)
            valid_df = staged_df.filter(F.size("vector") == self._length)
            sample = (
                bounded_sample(valid_df, F.col("id"), max_sample)
                .toArrow()["vector"]
                .combine_chunks()
            )
            self._hash = PolytopeHash(
                _to_matrix(sample) if count else np.zeros((1, 1)),
                tables,
                count / bucket_rows,
                seed,
            )
            hash_cols = {
                "buckets": _hash_to_buckets(self._hash, 1),
                "fingerprint": F.xxhash64("vector"),
            }
            self._rows = checkpoint_and_cleanup(valid_df.withColumns(hash_cols))

    def tune(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        max_queries: int = 200,
    ) -> ProbeTuning:
        """Find a probe count that reaches the target ``recall`` on a sample of at most ``max_queries`` queries.

        This costs one scan of the index.
        """
        sample = bounded_sample(
            self._asked(queries), F.col("id"), max_queries
        ).toArrow()
        if not len(sample):
            return ProbeTuning(1, 1.0)
        ids = sample["id"].to_numpy()
        points = _to_matrix(sample["vector"].combine_chunks())

        def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                query, row, distance = _exact_knn(
                    ids, points, batch["id"].to_numpy(), _to_matrix(batch["vector"]), k
                )
                yield ids[query], batch["id"].take(row), distance, batch[
                    "buckets"
                ].take(row)

        ground_truth = _best(
            map_batches(
                self._rows,
                brute_force_search,
                f"{_NEIGHBOUR_SCHEMA}, buckets array<long>",
            ),
            k,
        ).collect()
        probes = 1
        while True:
            probed_buckets = dict(zip(ids.tolist(), self._hash.buckets(points, probes)))
            n_hits = sum(
                np.isin(row.buckets, probed_buckets[row.query_id]).any()
                for row in ground_truth
            )
            if n_hits >= min(recall, 1) * len(ground_truth):
                return ProbeTuning(
                    probes, float(n_hits / len(ground_truth)) if ground_truth else 1.0
                )
            probes = math.ceil(probes * 1.25)

    def search(
        self, queries: DataFrame, probes: int, k: int = 10, tables_per_pass: int = 2
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

        Distances are exact, in double precision, and ties are broken by the smaller id. The row with the
        query's own id is excluded. Queries with too few candidates fall back to brute-force search, so
        each gets ``k`` neighbours if that many exist.

        Every table shuffles the vectors in its probed buckets. Searching ``tables_per_pass`` tables at a time
        limits executor disk usage to that many copies, and does not change the result.
        """
        queries_df = self._asked(queries)
        candidates_df = self._contenders(k)
        cells_df = self._cells(
            candidates_df,
            queries_df.withColumn("buckets", _hash_to_buckets(self._hash, probes)),
        )
        step, n_buckets = (
            tables * self._hash.buckets_per_table
            for tables in (tables_per_pass, self._hash.tables)
        )
        pass_dfs = [
            checkpoint_and_cleanup(
                _rerank_candidates(
                    cells_df.filter(F.col("bucket").between(start, start + step - 1)), k
                )
            )
            for start in range(0, n_buckets, step)
        ]
        approx_df = checkpoint_and_cleanup(
            _rank_neighbours(reduce(DataFrame.union, pass_dfs), k)
        )
        complete_ids_df = approx_df.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_df = checkpoint_and_cleanup(
            queries_df.join(complete_ids_df, "id", "left_anti")
        )
        if fallback_df.isEmpty():
            return approx_df
        first_table_buckets = F.sequence(
            F.lit(0).cast("long"), F.lit(self._hash.buckets_per_table - 1)
        )
        exact_df = _rank_neighbours(
            _rerank_candidates(
                self._cells(
                    candidates_df,
                    fallback_df.withColumn("buckets", first_table_buckets),
                ),
                k,
            ),
            k,
        )
        return approx_df.join(
            fallback_df, approx_df.query_id == fallback_df.id, "left_anti"
        ).unionByName(exact_df)

    def _asked(self, queries: DataFrame) -> DataFrame:
        return _select_valid_vectors(queries, *self._columns).filter(
            F.size("vector") == self._length
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return the indexed rows, dropping duplicate vectors that cannot be in any query's top ``k``.

        Identical vectors tie, and ties are broken by the smaller id, so only the first ``k`` are needed, plus
        one in case the query is among them. Spark also applies this limit before the shuffle.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy("fingerprint").orderBy("id")
        )
        ranked_df = self._rows.select(
            "fingerprint", F.col("id").alias("last_id"), duplicate_rank.alias("copy")
        )
        cutoffs_df = checkpoint_and_cleanup(
            ranked_df.filter(F.col("copy") == k + 1).drop("copy")
        )
        pruned_df = hot_join(self._rows, cutoffs_df, ["fingerprint"], "left").filter(
            "last_id IS NULL OR id <= last_id"
        )
        return pruned_df.select("id", "vector", "buckets")

    def _cells(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Partition both sides into bounded-size cells, pairing each query with all candidates in its ``buckets``."""
        is_query = F.col("is_query")
        entries_df = (
            candidates.withColumn("is_query", F.lit(False))
            .unionByName(
                checkpoint_and_cleanup(queries).withColumn("is_query", F.lit(True))
            )
            .select("is_query", "id", "vector", F.explode("buckets").alias("bucket"))
        )
        grid_sizes_df = entries_df.groupBy("bucket").agg(
            F.ceil(F.count_if(~is_query) / self._cell_rows).alias("row_parts"),
            F.ceil(F.count_if(is_query) / self._cell_rows).alias("query_parts"),
        )

        def explode_salts(count_col: str, is_salted_side: Column) -> Column:
            """Assign one salt to each entry on the salted side, and replicate the other side across all salts."""
            salt = F.array(F.pmod(F.xxhash64("id"), count_col))
            all_salts = F.sequence(F.lit(0), F.col(count_col) - 1)
            return F.explode(F.when(is_salted_side, salt).otherwise(all_salts))

        return (
            entries_df.join(
                checkpoint_and_cleanup(
                    grid_sizes_df.filter("row_parts > 0 AND query_parts > 0")
                ),
                "bucket",
            )
            .withColumn("row_part", explode_salts("row_parts", ~is_query))
            .withColumn("query_part", explode_salts("query_parts", is_query))
            .drop("row_parts", "query_parts")
        )


def _rerank_candidates(cells: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates per query and cell, by exact distance."""

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for cell in groups(batches, _CELL_KEYS):
            ids = cell["id"].to_numpy()
            points = _to_matrix(cell["vector"])
            is_query = cell["is_query"].to_numpy(zero_copy_only=False)
            query, row, distance = _exact_knn(
                ids[is_query], points[is_query], ids[~is_query], points[~is_query], k
            )
            yield ids[is_query][query], ids[~is_query][row], distance

    return map_batches(
        repartition_and_sort(cells, *_CELL_KEYS), rerank, _NEIGHBOUR_SCHEMA
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return _best(candidates, k).select("query_id", "rank", "vec_id", "score").distinct()


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return get_last_per_group(df, ["id"], ["vector"])


def _hash_to_buckets(hasher: PolytopeHash, probes: int) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        buckets = hasher.buckets(_to_matrix(vectors), probes)
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * buckets.shape[1], buckets.ravel()
        )

    return F.arrow_udf(hash_vectors, "array<long>")("vector")


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query.

    Spark also applies this limit before the shuffle. Duplicates from different hash tables get the same rank.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return (query index, point index, distance) for each query's ``k`` nearest points, excluding its own id.

    A matrix product selects the candidates, allowing for rounding error. Their distances are then
    recomputed from element-wise differences, which stays exact for near-duplicates.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start in range(0, len(queries) if len(points) else 0, _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        estimate = squared_norms - 2 * batch @ points.T
        error = 1e-11 * (squared_norms + np.einsum("ij,ij->i", batch, batch)[:, None])
        kth = min(k, len(points) - 1)
        cutoff = np.partition(estimate + error, kth, axis=1)[:, kth, None]
        query, point = np.nonzero(
            (estimate - error <= cutoff)
            & (query_ids[start : start + len(batch), None] != ids)
        )
        distance = np.sqrt(np.square(batch[query] - points[point]).sum(axis=1))
        top_k = np.lexsort((ids[point], distance, query))[
            np.arange(len(query)) - np.searchsorted(query, query) < k
        ]
        results.append((query[top_k] + start, point[top_k], distance[top_k]))
    return tuple(map(np.concatenate, zip(*results)))
