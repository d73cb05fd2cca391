"""Jobs that process ``container_specs``, the table of containers to deploy in each rollout."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import call
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions import flat
from fleetframe.operators import decode, export, quarantine, rewrites, rollouts
from fleetframe.operators.lookups import DEFAULT_REGISTRY_URL
from fleetframe.plans import inputs
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached, run_concurrently, materialize

# A condition (Column or SQL expression) and a mapping of fields to new values; see ``operators.rewrites``.
Rule = tuple[Column | str, Mapping[str, Any]]
# Building a Column requires an active session, so rules can also be supplied lazily by a callable.
Rules = Sequence[Rule] | Callable[[], Sequence[Rule]]


def prepare_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    default_url: str = DEFAULT_REGISTRY_URL,
) -> DataFrame:
    """Validate specs, resolve the required image pulls and their logins, and serialize the create requests.

    Writes ``quarantine``, ``create_requests`` (JSON Lines), ``plan`` and the distinct ``pulls``; a
    rerun overwrites each. Returns the plan, with one action per spec.
    """
    output_root = inputs.resolve_output_folder(spark, output_dir)
    with cached(inputs.specs(spark, data_dir)) as specs:

        def publish_requests() -> None:
            outputs.publish(
                quarantine.get_spec_rejects(specs), f"{output_root}/quarantine"
            )
            outputs.publish_json(
                export.serialize_create_requests(specs),
                f"{output_root}/create_requests",
            )

        def publish_plan() -> DataFrame:
            images = inputs.load_current_images(spark, data_dir)
            logins = inputs.logins(spark, data_dir)
            plan = outputs.publish(
                rollouts.plan_rollout(specs, images, logins, default_url),
                f"{output_root}/plan",
            )
            outputs.publish(rollouts.get_required_pulls(plan), f"{output_root}/pulls")
            return plan

        return run_concurrently(spark, call, [publish_requests, publish_plan])[-1]


def missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the images that each host must pull before its specs can run."""
    return rollouts.find_missing_images(
        inputs.specs(spark, data_dir), inputs.load_current_images(spark, data_dir)
    )


def rollout_port_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host ports requested by a spec that conflict with a running container or another spec."""
    requested_ports = materialize(
        rollouts.get_requested_ports(inputs.specs(spark, data_dir))
    )
    return rollouts.find_port_conflicts(
        requested_ports, inputs.load_current_containers(spark, data_dir)
    )


def spec_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settings that differ between each named spec and the current container with that name."""
    return rollouts.detect_spec_drift(
        inputs.specs(spark, data_dir), inputs.load_current_inspections(spark, data_dir)
    )


def rewrite_container_configs(
    spark: SparkSession, data_dir: str, *, rules: Rules
) -> DataFrame:
    """Return the configs of valid specs after applying ``rules`` in order."""
    specs = _load_valid_specs(spark, data_dir)
    return _apply_config_rules(specs, rules).select(
        "spec_id", "matched", *flat.flatten_config()
    )


def rewrite_host_configs(
    spark: SparkSession, data_dir: str, *, rules: Rules
) -> DataFrame:
    """Return the host configs of valid specs after applying ``rules`` in order."""
    specs = _load_valid_specs(spark, data_dir)
    return _apply_host_config_rules(specs, rules).select(
        "spec_id", "matched", *flat.flatten_host_config()
    )


def migrate_specs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    config_rules: Rules = (),
    host_rules: Rules = (),
) -> DataFrame:
    """Apply the config and host config rules and write the result as a new ``container_specs`` table.

    The output has the input's schema, with JSON documents in API format. Invalid specs go to ``quarantine``.
    """
    output_root = inputs.resolve_output_folder(spark, output_dir)
    with cached(inputs.specs(spark, data_dir)) as specs:
        outputs.publish(quarantine.get_spec_rejects(specs), f"{output_root}/quarantine")
        migrated_specs = _apply_host_config_rules(
            _apply_config_rules(specs, config_rules), host_rules
        )
        return outputs.publish(
            export.serialize_specs(migrated_specs), f"{output_root}/container_specs"
        )


def _load_valid_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.specs(spark, data_dir)
        .filter(decode.is_valid())
        .withColumn("matched", F.lit(False))
    )


def _apply_config_rules(specs: DataFrame, rules: Rules) -> DataFrame:
    for condition, updates in rules() if callable(rules) else rules:
        specs = rewrites.rewrite_configs(specs, condition, **updates)
    return specs


def _apply_host_config_rules(specs: DataFrame, rules: Rules) -> DataFrame:
    for condition, updates in rules() if callable(rules) else rules:
        specs = rewrites.rewrite_host_configs(specs, condition, **updates)
    return specs
