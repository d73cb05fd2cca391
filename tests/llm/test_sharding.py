import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetframe.llm import jobs, sharding
from tests.llm.texts import make_df


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_writes_all_documents_and_adding_a_shard_moves_rows_only_to_it(
    spark, corpus_dir, corpus
):
    rows = jobs.shard_documents(spark, corpus_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in corpus.items()
    ]
    assert sorted((row.doc_id, row["size"], row.text_crc32) for row in rows) == sorted(
        expected
    )
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)


def test_shard_sizes_follow_weights_and_removing_a_shard_moves_only_its_rows(spark):
    records_df = spark.range(30_000).toDF("doc_id")
    sizes = dict(
        records_df.groupBy(sharding.shard_for_key(F.col("doc_id"), [1, 0, 2, 3]))
        .count()
        .collect()
    )
    assert sizes == pytest.approx({0: 5_000, 2: 10_000, 3: 15_000}, rel=0.05)
    moves_df = sharding.plan_rebalance(records_df, [1, 0, 2, 3], [1, 0, 0, 3])
    assert dict(moves_df.groupBy("shard").count().collect()) == {2: sizes[2]}


def test_hot_key_maps_to_one_shard_and_slots_are_independent_of_partitioning(spark):
    docs_df = make_df(spark, [(n, "hot" if n % 2 else f"text {n}") for n in range(600)])
    rows = sharding.assign_shards(docs_df, [1] * 5, key_col="text").collect()
    assert len({row.shard for row in rows if row.text == "hot"}) == 1
    assert sorted(rows) == sorted(
        sharding.assign_shards(
            docs_df.repartition(7), [1] * 5, key_col="text"
        ).collect()
    )
    assert_contiguous_slots(rows)


def test_preserves_edge_case_rows(spark):
    edge_cases = [
        (None, "no id"),
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "x" * 2_000_000),
    ]
    docs_df = make_df(
        spark, edge_cases, clashing=["shard", "slot", "place", "record", "a.b"]
    )
    rows = sharding.assign_shards(docs_df, [1, 1]).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_cases)
    assert {(row.place, row.record, row["a.b"]) for row in rows} == {("unrelated",) * 3}
    assert_contiguous_slots(rows)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert sharding.write_shards(
        sharding.assign_shards(make_df(spark, []), [1]), f"{tmp_path}/shards"
    ).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        sharding.shard_for_key(F.lit(1), weights)
