"""Jobs that train models on historical fleet data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.learning import outliers, pulls, templates
from fleetframe.operators import builds, logs, transfers
from fleetframe.plans import inputs
from fleetframe.sources import outputs
from fleetframe.sources.scratch import materialize
from fleetframe.sources.tables import read_captures


def predict_pull_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime,
) -> DataFrame:
    """Train on pulls before ``cutoff`` and predict the failure probability of each later pull.

    Writes the ``model`` table and an ``errors`` table comparing the model's error with a baseline.
    """
    return _evaluate(spark, data_dir, output_dir, cutoff, pulls.evaluate_failure)


def predict_pull_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime,
) -> DataFrame:
    """Train on successful pulls before ``cutoff`` and predict the duration of each later one.

    Writes the ``model`` table and an ``errors`` table comparing the model's error with a baseline.
    """
    return _evaluate(spark, data_dir, output_dir, cutoff, pulls.evaluate_duration)


def mine_log_templates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_variants: int = 3,
) -> DataFrame:
    """Mine templates from log lines, transfer errors and build errors, and write them to ``templates``."""
    captures = read_captures(spark, data_dir)
    lines = logs.assemble_lines(logs.chunks(captures)).select(
        F.col("channel").alias("source"),
        F.lit(False).alias("is_failure"),
        "host",
        "ts",
        F.col("line").alias("text"),
    )
    columns = ["op", F.lit(True), "host", "started_at", "error"]
    failures = (
        transfers.outcomes(captures)
        .select(*columns)
        .union(builds.get_outcomes(captures).select(*columns))
    )
    mined_templates = templates.mine_templates(
        lines.union(failures.dropna(subset="error")), min_variants
    )
    return outputs.publish(
        mined_templates, f"{inputs.resolve_output_folder(spark, output_dir)}/templates"
    )


def unusual_container_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-image config frequencies, write them to ``usual_configs``, and rank containers by outlier score."""
    features = materialize(
        outliers.extract_features(inputs.load_current_inspections(spark, data_dir))
    )
    model = outputs.publish(
        outliers.fit_frequencies(features),
        f"{inputs.resolve_output_folder(spark, output_dir)}/usual_configs",
    )
    return outliers.rank_outliers(features, model)


def _evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cutoff: datetime,
    evaluate: Callable[[DataFrame, datetime, str], pulls.Evaluation],
) -> DataFrame:
    output_root = inputs.resolve_output_folder(spark, output_dir)
    completed_pulls = pulls.filter_completed_pulls(
        transfers.outcomes(read_captures(spark, data_dir), ["image_pull"])
    )
    evaluation = evaluate(completed_pulls, cutoff, f"{output_root}/model")
    outputs.publish(evaluation.errors, f"{output_root}/errors")
    return evaluation.predictions
