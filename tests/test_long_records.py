"""Tests that jobs scale linearly, not quadratically, with the length of a list, file or line."""

import base64
import json

import pytest

from tests.builders import make_capture, image, listed_container, write_data_dir
from tests.compare import assert_matches_model
from tests.model.fleet import Fleet
from tests.settings import get_configured_jobs

LENGTH = 20_000


@pytest.fixture(scope="module")
def long_records(tmp_path_factory):
    ids = [f"{n:064x}" for n in range(LENGTH)]
    containers = [
        *map(listed_container, ids),
        listed_container("nameless", Image=""),
        None,
    ]
    list_captures = [
        make_capture("container_list", 1, containers),
        make_capture(
            "image_list",
            2,
            [4, image("popular", tags=[f"app:{tag}" for tag in ids]), image("plain")],
        ),
    ]
    # Dummy credentials.
    auth_entry = {"auth": base64.b64encode(b"me:not-a-real-password").decode()}
    tables = {
        "captures": [
            *list_captures,
            *list_captures,
            make_capture("container_logs", 3, "word " * 10 * LENGTH, channel="stdout"),
        ],
        "login_files": [
            {
                "host": "h1",
                "login_json": json.dumps(dict.fromkeys(reversed(ids), auth_entry)),
            }
        ],
        "retag_requests": [
            {
                "retag_id": n,
                "host": "h1",
                "source_ref": source,
                "target_ref": f"app:{ids[-1]}",
            }
            for n, source in enumerate(("popular", "plain"))
        ],
    }
    return Fleet(write_data_dir(tmp_path_factory.mktemp("long"), **tables))


@pytest.mark.parametrize("name", ["list_containers", "plan_retags"])
def test_results_are_not_truncated(spark, long_records, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_model(
            name,
            get_configured_jobs()[name](spark, long_records.data_dir),
            long_records,
        )
    )


def test_log_template_preserves_all_tokens_of_long_line(spark, long_records):
    (template_row,) = get_configured_jobs()["mine_log_templates"](
        spark, long_records.data_dir
    ).collect()
    assert len(template_row.template.split()) == 10 * LENGTH
