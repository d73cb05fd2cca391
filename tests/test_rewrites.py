"""Tests for bulk config rewrites with caller-supplied conditions and values."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from examples.rewrite_rules import config_policy, host_policy
from fleetframe.functions import flat
from fleetframe.operators import decode, rewrites
from fleetframe.plans import rollouts
from tests.builders import write_data_dir
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def specs(spark):
    rows = [
        (
            1,
            '{"Image": "app", "User": "me", "Env": ["OLD=1"]}',
            '{"Memory": 5, "CpusetCpus": "0"}',
        ),
        (2, '{"Image": "b"}', None),
    ]
    return decode.specs(
        spark.createDataFrame(rows, "spec_id bigint, config string, host_config string")
    )


def test_rewrite_updates_only_rows_matching_condition(specs):
    rewritten_df = rewrites.rewrite_configs(
        specs,
        F.col("config.user_name") == "me",
        image="new",
        entry_point=None,
        env={"A": "1"},
        user_name="",
        labels={},
        exposed_ports=[],
    )
    flattened_df = rewritten_df.select("matched", *flat.flatten_config()).select(
        "matched", "image", "entry_point", "env", "user_name", "labels"
    )
    assert_same_rows(
        collect_rows(flattened_df),
        [
            (True, "new:latest", None, ["A=1"], None, []),
            (False, "b:latest", None, [], None, []),
        ],
    )


def test_host_config_rewrite_accepts_all_value_formats(specs):
    rewritten_df = rewrites.rewrite_host_configs(
        specs.filter("spec_id = 1"),
        F.lit(True),
        devices=[("/a", "/b", "r")],
        port_bindings={"81/tcp": [], "80/udp": [("::", 1), ("", 2)]},
        limits={"cpu_shares": 2},
        restart_policy="always",
        network_mode=F.concat(F.lit("net-"), "spec_id"),
    )
    row = rewritten_df.select(*flat.flatten_host_config()).first()
    assert (row.devices, row.port_bindings) == (
        ["/a:/b:r"],
        ["80/udp=:2", "80/udp=:::1", "81/tcp"],
    )
    assert (row.memory, row.cpu_shares, row.cpuset) == (0, 2, None)
    assert (row.restart_policy, row.max_retries, row.network_mode) == (
        "always",
        None,
        "net-1",
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"colour": "red"},
        {"restart_policy": "on_failure"},
        {"restart_policy": "often"},
        {"limits": {"disk": 1}},
    ],
)
def test_unknown_fields_and_values_are_rejected(specs, changes):
    with pytest.raises(ValueError):
        rewrites.rewrite_host_configs(specs, F.lit(True), **changes)


def test_invalid_value_fails_job(specs):
    with pytest.raises(PySparkException, match="Invalid new value: /a:/b:rw"):
        rewrites.rewrite_host_configs(specs, F.lit(True), binds=["/a:/b:rw"]).collect()


def test_migration_produces_valid_specs_and_is_idempotent(spark, odd, tmp_path):
    def collect_configs(data_dir, rules=config_policy):
        return collect_rows(
            rollouts.rewrite_container_configs(spark, data_dir, rules=rules).drop(
                "matched"
            )
        )

    migrated_df = rollouts.migrate_specs(
        spark, odd.data_dir, config_rules=config_policy, host_rules=host_policy
    )
    migrated_dir = write_data_dir(
        tmp_path, container_specs=migrated_df.toArrow().to_pylist()
    )
    assert_same_rows(
        collect_configs(migrated_dir, rules=[]), collect_configs(odd.data_dir)
    )
    assert_same_rows(collect_configs(migrated_dir), collect_configs(odd.data_dir))
