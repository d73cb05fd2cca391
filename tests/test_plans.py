"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.compare import get_physical_plan
from tests.settings import get_configured_jobs

JOBS = get_configured_jobs()


@pytest.mark.parametrize(
    ("name", "parses", "shuffles"),
    [
        ("normalize_image_refs", 0, 0),
        ("rewrite_host_configs", 2, 0),
        ("classify_api_calls", 0, 1),
        ("container_env", 1, 1),
        ("image_tag_index", 1, 1),
        ("image_usage", 1, 2),
        ("tail_logs", 0, 1),
        ("registry_reliability", 1, 8),
        ("build_outcomes", 1, 7),
    ],
)
def test_documents_are_parsed_once_in_jvm_with_expected_shuffle_count(
    spark, odd, name, parses, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, odd.data_dir))
    assert plan.count("parseJson(concat(") == parses
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["classify_api_calls", "api_error_rollup", "capture_completeness"]
)
def test_api_call_jobs_prune_body_column(spark, odd, name):
    assert "body:string" not in get_physical_plan(JOBS[name](spark, odd.data_dir))


@pytest.mark.parametrize(
    ("name", "conditions"),
    [
        ("image_usage", ["EqualTo(op,container_list)", "EqualTo(http_status,200)"]),
        ("build_outcomes", ["[IsNotNull(op), EqualTo(op,image_build)]"]),
        (
            "filter_logs",
            [
                "EqualTo(op,container_logs)",
                "EqualTo(channel,stdout)",
                "GreaterThanOrEqual(ts,",
            ],
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd, name, conditions):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*", get_physical_plan(JOBS[name](spark, odd.data_dir))
        )
    )
    assert all(condition in pushed_filters for condition in conditions)


def test_scan_of_other_operations_prunes_non_key_string_columns(spark, odd):
    plan = get_physical_plan(JOBS["build_outcomes"](spark, odd.data_dir))
    (read_schema,) = re.findall(
        r"PushedFilters: .*Not\(EqualTo\(op,image_build\)\).*\nReadSchema: (.*)", plan
    )
    assert re.findall(r"(\w+):string", read_schema) == ["host", "op", "request_id"]


@pytest.mark.parametrize("name", ["image_usage", "container_env", "tail_logs"])
def test_window_group_limit_selects_latest_rows_before_shuffle(spark, odd, name):
    assert re.search(
        r"(row_number|dense_rank)\(.*\), \d+, Partial",
        get_physical_plan(JOBS[name](spark, odd.data_dir)),
    )
