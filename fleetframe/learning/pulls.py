"""Predict the failure risk and duration of an image pull from features available when it starts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import image_names
from fleetframe.functions.times import timestamp_literal
from fleetframe.learning import effects
from fleetframe.operators.skew import hot_join
from fleetframe.schemas import REQUEST_KEY
from fleetframe.sources import outputs
from fleetframe.sources.scratch import materialize

# Ordered from coarse to fine, so that finer features are fitted only to the remaining residuals.
FAILURE_FEATURES = ("registry", "site", "registry_shift", "host")
DURATION_FEATURES = ("registry", "warmth", "site", "repository")

_SHIFT_SECONDS = 4 * 3600
_MIN_RISK = 0.001


@dataclass(frozen=True)
class Evaluation:
    """Predictions for pulls starting at or after the cutoff, and one row of model and baseline errors."""

    predictions: DataFrame
    errors: DataFrame


def filter_completed_pulls(outcomes: DataFrame) -> DataFrame:
    """Filter ``transfers.outcomes`` to image pulls that succeeded or failed."""
    return outcomes.filter(
        (F.col("op") == "image_pull") & (F.col("outcome") != "incomplete")
    ).select(
        *REQUEST_KEY,
        "target",
        "started_at",
        "ended_at",
        "duration_ms",
        (F.col("outcome") == "failed").alias("failed"),
    )


def with_features(pulls: DataFrame) -> DataFrame:
    """Add features derived from the host, target and ``started_at`` of a planned or recorded pull.

    ``site`` is the host's domain, and a shift is a four-hour bucket of the UTC day.
    """
    registry = image_names.registry_label(F.col("target"))
    image = image_names.try_canonicalize(F.col("target"))
    time_bucket = F.floor(
        F.pmod(F.unix_seconds("started_at"), F.lit(86400)) / _SHIFT_SECONDS
    )
    return pulls.withColumns(
        {
            "registry": registry,
            "image": image,
            "repository": image_names.strip_tag(image),
            "site": F.regexp_replace("host", r"\A[^.]*\.?", ""),
            "registry_shift": F.concat_ws(" ", registry, time_bucket.cast("string")),
        }
    )


def with_cache_warmth(pulls: DataFrame, successful_pulls: DataFrame) -> DataFrame:
    """Add ``warmth``: whether the host had finished pulling the same image or repository before this pull started.

    If so, some layers are already cached. Both inputs must come from ``with_features``.
    """
    joined_df = pulls
    for key_col in ("image", "repository"):
        first_pulls = successful_pulls.groupBy("host", key_col).agg(
            F.min("ended_at").alias(f"{key_col}_since")
        )
        joined_df = hot_join(joined_df, first_pulls, ["host", key_col], "left")
    started_at = F.col("started_at")
    warmth = (
        F.when(F.col("image_since") < started_at, "image")
        .when(F.col("repository_since") < started_at, "repository")
        .otherwise("cold")
    )
    return joined_df.select(*pulls.columns, warmth.alias("warmth"))


def predict_failure_risk(pulls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of failure."""
    risk = F.least(F.greatest("prediction", F.lit(_MIN_RISK)), F.lit(1 - _MIN_RISK))
    return effects.predict(pulls, model, FAILURE_FEATURES).select(
        *pulls.columns, risk.alias("risk")
    )


def predict_duration(pulls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_ms``, converted back from the model's log1p(milliseconds) scale."""
    predicted_ms = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return effects.predict(pulls, model, DURATION_FEATURES).select(
        *pulls.columns, predicted_ms.alias("predicted_ms")
    )


def evaluate_failure(
    finished: DataFrame, cutoff: datetime, model_table: str
) -> Evaluation:
    """Train on pulls that start before ``cutoff``, save the model, and score the rest with the saved copy."""
    train_df, test_df = _train_test_split(
        with_features(finished).withColumn("label", F.col("failed").cast("double")),
        cutoff,
    )
    model = outputs.publish(
        effects.fit(train_df, FAILURE_FEATURES, "label", default=0.5), model_table
    )
    scored_df = materialize(predict_failure_risk(test_df, model))
    return Evaluation(
        scored_df.select(*REQUEST_KEY, "registry", "failed", "risk"),
        _compute_mse(train_df, scored_df, F.col("risk")),
    )


def evaluate_duration(
    finished: DataFrame, cutoff: datetime, model_table: str
) -> Evaluation:
    """Like ``evaluate_failure``, but for the duration of successful pulls. Errors use the log1p(milliseconds) scale."""
    successful_pulls = materialize(with_features(finished.filter(~F.col("failed"))))
    train_df, test_df = _train_test_split(
        with_cache_warmth(successful_pulls, successful_pulls).withColumn(
            "label", F.log1p("duration_ms")
        ),
        cutoff,
    )
    model = outputs.publish(
        effects.fit(train_df, DURATION_FEATURES, "label"), model_table
    )
    scored_df = materialize(predict_duration(test_df, model))
    predictions = scored_df.select(
        *REQUEST_KEY, "registry", "duration_ms", "predicted_ms"
    )
    return Evaluation(
        predictions, _compute_mse(train_df, scored_df, F.log1p("predicted_ms"))
    )


def _train_test_split(
    labelled_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(labelled_df)
    is_before_cutoff = F.col("started_at") < timestamp_literal(cutoff)
    return materialized_df.filter(is_before_cutoff), materialized_df.filter(
        ~is_before_cutoff
    )


def _compute_mse(
    train_df: DataFrame, scored_df: DataFrame, prediction: Column
) -> DataFrame:
    """Compute the mean squared error of the model and of a baseline that predicts each registry's training mean."""
    train_count, global_mean = train_df.agg(F.count("*"), F.avg("label")).first()
    registry_means = train_df.groupBy("registry").agg(
        F.avg("label").alias("registry_mean")
    )
    baseline = F.coalesce("registry_mean", F.lit(global_mean))
    return hot_join(scored_df, registry_means, ["registry"], "left").agg(
        F.lit(train_count).cast("long").alias("training_pulls"),
        F.count("*").alias("scored_pulls"),
        F.avg((prediction - F.col("label")) ** 2).alias("model_error"),
        F.avg((baseline - F.col("label")) ** 2).alias("baseline_error"),
    )
