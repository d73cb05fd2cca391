"""Tests that sketch-based estimates stay within their error bounds."""

import math
from datetime import date

import pytest

from fleetframe.operators import reach
from fleetframe.plans import calls, images
from fleetframe.sources import outputs
from tests.model.fleet import TRANSFER_OPS, group_by, millis_between, registry_of


@pytest.fixture(params=["odd", "large_sample"])
def fleet(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(row, records):
    assert row.sightings == len(records)
    for estimate, exact in (
        (row.containers, len({(r.host, r.doc["Id"]) for r in records})),
        (row.hosts, len({r.host for r in records})),
    ):
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_image_reach_estimates_are_within_tolerance(spark, fleet, tmp_path):
    def get_repository(record):
        return record.doc["Image"].rpartition(":")[0]

    records = fleet.valid("container_list")
    expected = group_by(
        records, lambda r: (get_repository(r), str(r.ts.date()))
    ) | group_by(records, lambda r: (get_repository(r), "all"))
    rows = images.approx_image_reach(spark, fleet.data_dir, str(tmp_path)).collect()
    assert sorted((row.repository, row.period) for row in rows) == sorted(expected)
    for row in rows:
        assert_estimates_close(row, expected[row.repository, row.period])

    start_date = date(2025, 3, 7)
    end_date = date(2025, 3, 9)
    expected_in_range = group_by(
        (r for r in records if start_date <= r.ts.date() <= end_date), get_repository
    )
    rows = reach.between(
        outputs.read_current(spark, f"{tmp_path}/daily_reach"), start_date, end_date
    ).collect()
    assert len(rows) == len(expected_in_range)
    for row in rows:
        assert_estimates_close(row, expected_in_range[row.repository])


def test_transfer_time_percentiles_are_within_tolerance(spark, fleet):
    successful_transfers = group_by(
        (r for r in fleet.requests_of(*TRANSFER_OPS) if r.outcome == "succeeded"),
        lambda r: (registry_of(r.target), r.op),
    )
    rows = calls.approx_transfer_times(spark, fleet.data_dir).collect()
    assert sorted((row.registry, row.op) for row in rows) == sorted(
        successful_transfers
    )
    for row in rows:
        durations = sorted(
            millis_between(r.start, r.end)
            for r in successful_transfers[row.registry, row.op]
        )
        assert (row.transfers, row.max_ms) == (len(durations), durations[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = math.floor((quantile - 0.01) * len(durations))
            max_rank = math.ceil((quantile + 0.01) * len(durations))
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]
