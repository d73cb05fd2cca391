"""Compare every job that has an exact result against its pure-Python reference model."""

import pytest

from tests.compare import assert_matches_model, get_reference_model
from tests.settings import get_configured_jobs

JOBS = get_configured_jobs()
EXACT_JOBS = [name for name in JOBS if get_reference_model(name)]


def test_only_approximate_and_ml_jobs_lack_reference_model():
    assert set(JOBS) - set(EXACT_JOBS) == {
        "approx_image_reach",
        "approx_transfer_times",
        "predict_pull_failure",
        "predict_pull_duration",
        "mine_log_templates",
        "unusual_container_configs",
    }


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_model_on_edge_cases(spark, odd, side_by_side, name):
    assert list(
        get_reference_model(name)(odd)
    ), "the odd rows should give this job something to do"
    side_by_side(
        lambda name: assert_matches_model(name, JOBS[name](spark, odd.data_dir), odd)
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_model_on_sample_tables(spark, sample, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_model(
            name, JOBS[name](spark, sample.data_dir), sample
        )
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, side_by_side, name):
    assert side_by_side(lambda name: JOBS[name](spark, empty_dir).collect()) == []
