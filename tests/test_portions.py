"""Tests that the data per task stays bounded regardless of input size or row size skew."""

import json
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetframe.plans import loading
from fleetframe.sources import portions, typed_tables
from fleetframe.sources.tables import read_captures
from tests.builders import timestamp_at, make_capture, listed_container, write_data_dir
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

TASK_BYTES = 256 << 10


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(portions, "TASK_BYTES", TASK_BYTES)


def make_skewed_captures(num_lists):
    """Build a few large list responses and many small messages, with every row duplicated."""
    body = json.dumps([listed_container("c", Command="x" * 5_000)])
    rows = [
        make_capture("container_list", f"list{n}", body, ts=timestamp_at(n * 60))
        for n in range(num_lists)
    ]
    return 2 * (
        rows
        + [
            make_capture("image_pull", "pull", {"status": "Waiting"}, seq=n)
            for n in range(5 * num_lists)
        ]
    )


def max_text_length_per_file(files, column):
    return max(
        sum(
            map(
                len, pq.ParquetFile(urlparse(str(file)).path).read()[column].to_pylist()
            )
        )
        for file in files
    )


@pytest.mark.parametrize("lists", [200, 800])
def test_large_lists_are_partitioned_by_byte_size(spark, tmp_path, lists):
    captures_df = read_captures(
        spark, write_data_dir(tmp_path, captures=make_skewed_captures(lists))
    )
    with typed_tables.by_op(captures_df) as partitioned_df:
        assert (
            max_text_length_per_file(partitioned_df.inputFiles(), "body")
            < 1.5 * TASK_BYTES
        )
        assert_same_rows(
            collect_rows(partitioned_df.select(*captures_df.columns)),
            collect_rows(captures_df.distinct()),
        )


def test_distinct_is_null_safe_and_drops_only_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(portions, "TASK_BYTES", 200)
    rows = [
        (group, key, text)
        for group in ("a", "", None)
        for key in (1, 2, None)
        for text in ("x", "", None)
    ]
    input_df = spark.createDataFrame(2 * rows, "group string, key long, text string")
    assert_same_rows(
        collect_rows(portions.distinct(input_df, [F.col("group")], ["key"])), rows
    )


@pytest.fixture
def few_cores(spark):
    """Make scans pack files into partitions as they do when input files far outnumber cores."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_capture_files_are_shuffled_once_into_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget

    def spy_write(df):
        if "body" in df.columns:
            plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    data_dir = write_data_dir(tmp_path, captures=make_skewed_captures(400))
    loaded_df = loading.read_captures(
        spark, f"{tmp_path}/out", parquet_dirs=[f"{data_dir}/captures.parquet"]
    )
    assert_same_rows(
        collect_rows(loaded_df.drop("capture_date")),
        collect_rows(read_captures(spark, data_dir).distinct()),
    )
    assert len(re.findall(r"^\(\d+\) Exchange", "\n".join(plans), re.MULTILINE)) == 1
    assert (
        max_text_length_per_file(tmp_path.glob("out/captures.parquet/*/part-*"), "body")
        < 1.5 * TASK_BYTES
    )
