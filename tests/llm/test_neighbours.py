import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetframe.llm import jobs
from fleetframe.llm.neighbours import NeighbourIndex
from tests.llm.texts import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(rows, vectors, query_ids, k=10):
    """Validate ranks, ordering and distances against brute force, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        ids = [row.vec_id for row in neighbours]
        assert [row["rank"] for row in neighbours] == list(
            range(1, k + 1)
        ) and query_id not in ids
        assert [row.score for row in neighbours] == pytest.approx(
            distances[ids], rel=1e-12
        )
        hits += len(
            set(ids)
            & set(
                [n for n in np.argsort(distances, kind="stable") if n != query_id][:k]
            )
        )
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_reported_recall_matches_measured_recall_on_sample_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    rows = jobs.find_nearest_neighbours(spark, data_dir).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 100))
        == rows[0].sampled_recall
        >= 0.97
    )


def test_recall_holds_for_unseen_queries_with_unnormalised_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = 1000 + rng.normal(size=(3000, 12)) * rng.lognormal(size=(3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = NeighbourIndex(vectors_df, bucket_rows=20, cell_rows=64)
    tuning = index.tune(vectors_df.filter("vec_id % 3 = 1"), max_queries=60)
    rows = index.search(vectors_df.filter("vec_id % 10 = 0"), tuning.probes).collect()
    assert (
        tuning.probes < 20
        and validate_and_compute_recall(rows, vectors, range(0, 3000, 10)) >= 0.93
    )


def test_large_duplicate_group_breaks_ties_by_lowest_id(spark):
    vectors_df = spark.range(200_000).selectExpr(
        "id AS vec_id", "array(1d, if(id % 1000 = 7, id, 0)) AS embedding"
    )
    neighbours_df = NeighbourIndex(vectors_df).search(
        vectors_df.filter("vec_id % 2 = 0"), probes=1, k=3
    )
    ids_by_query_df = neighbours_df.groupBy("query_id").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")
    )
    counts = {
        tuple(ids): count
        for ids, count in ids_by_query_df.groupBy("ids").count().collect()
    }
    assert counts == {(1, 2, 3): 1, (0, 1, 3): 1, (0, 1, 2): 99_998}


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-5.0, 0.0]),
        (1, [-5.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.1])],
        VECTOR_SCHEMA,
        clashing=["id", "vector", "buckets"],
    )
    rows = (
        NeighbourIndex(vectors_df)
        .search(vectors_df.filter("vec_id = 0 OR vec_id > 3"), probes=1)
        .collect()
    )
    assert sorted(rows) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, 6.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    index = NeighbourIndex(empty_df)
    assert index.search(empty_df, index.tune(empty_df).probes).isEmpty()
