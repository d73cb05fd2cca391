"""Job settings assumed by the Python reference implementations and SQL statements."""

from datetime import datetime, timezone
from functools import partial

from examples.rewrite_rules import config_policy, host_policy
from fleetframe import catalog

CUTOFF = datetime(2025, 3, 13, tzinfo=timezone.utc)

JOB_SETTINGS = {
    "rewrite_container_configs": {"rules": config_policy},
    "rewrite_host_configs": {"rules": host_policy},
    "migrate_specs": {"config_rules": config_policy, "host_rules": host_policy},
    "filter_logs": {
        "since": datetime(2025, 3, 8, tzinfo=timezone.utc),
        "timestamps": True,
    },
    "tail_logs": {"limit": 20},
    "first_match": {"log_phrase": "ready to serve", "build_phrase": "warning"},
    "follow_logs": {"since": datetime(2025, 3, 5, tzinfo=timezone.utc)},
    "follow_container_logs": {"stderr": True, "timestamps": True},
    "predict_pull_failure": {"cutoff": CUTOFF},
    "predict_pull_duration": {"cutoff": CUTOFF},
}


def get_configured_jobs():
    return {
        name: partial(job, **JOB_SETTINGS.get(name, {}))
        for name, job in catalog.jobs().items()
    }
