"""An additive model of categorical effects, fitted with grouped aggregations and stored as a table.

A prediction is the global mean plus one effect per feature. Each feature is fitted to the residuals
of the previous ones, and its effects are shrunk towards 0 by empirical Bayes, based on how much of
the between-category variance exceeds noise. The model has no hyperparameters, drops uninformative
features, gives rare or unseen categories little or no effect, and scales to millions of categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import materialize

INTERCEPT = "(mean)"


def fit(
    train_df: DataFrame, features: Sequence[str], label_col: str, default: float = 0.0
) -> DataFrame:
    """Fit the model and return it as (feature, value, effect) rows. With no training rows it predicts ``default``."""
    mean = train_df.agg(F.coalesce(F.avg(label_col), F.lit(default))).first()[0]
    effect_dfs = [
        train_df.sparkSession.range(1, numPartitions=1).select(
            *_model_columns(INTERCEPT, F.lit(""), F.lit(mean))
        )
    ]
    residuals = train_df.select(*features, (F.col(label_col) - mean).alias("residual"))
    for feature in features:
        effect_dfs.append(_fit_feature(residuals, feature))
        joined_df = _join_feature_effect(residuals, feature, effect_dfs[-1])
        residuals = joined_df.select(
            *features, (F.col("residual") - F.col("effect")).alias("residual")
        )
    return reduce(DataFrame.union, effect_dfs)


def predict(df: DataFrame, model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``prediction`` column: the intercept plus the effect of each feature."""
    scored_df = df.withColumn(
        "prediction",
        F.lit(model.filter(F.col("feature") == INTERCEPT).first()["effect"]),
    )
    for feature in features:
        joined_df = _join_feature_effect(
            scored_df, feature, model.filter(F.col("feature") == feature)
        )
        scored_df = joined_df.select(
            *df.columns, (F.col("prediction") + F.col("effect")).alias("prediction")
        )
    return scored_df


def _fit_feature(residuals: DataFrame, feature: str) -> DataFrame:
    row_count = F.col("rows")
    residual_sum = F.col("total")
    category_stats = materialize(
        residuals.dropna(subset=feature)
        .groupBy(feature)
        .agg(
            F.count("*").alias("rows"),
            F.sum("residual").alias("total"),
            F.sum(F.col("residual") ** 2).alias("squares"),
        )
    )
    num_categories, total_rows, ss_between, ss_total = category_stats.agg(
        F.count("*"),
        F.sum(row_count),
        F.sum(residual_sum * residual_sum / row_count),
        F.sum("squares"),
    ).first()
    if not num_categories or total_rows == num_categories:
        return category_stats.limit(0).select(
            *_model_columns(feature, F.col(feature), residual_sum)
        )
    # One-way ANOVA splits the variance into within-category noise and between-category signal.
    noise_var = max(ss_total - ss_between, 0.0) / (total_rows - num_categories)
    signal_var = max(ss_between - num_categories * noise_var, 0.0) / total_rows
    effect = F.try_divide(residual_sum * signal_var, row_count * signal_var + noise_var)
    return category_stats.select(
        *_model_columns(feature, F.col(feature), effect)
    ).filter(F.col("effect") != 0)


def _join_feature_effect(df: DataFrame, feature: str, effects: DataFrame) -> DataFrame:
    effect_lookup = effects.select(F.col("value").alias(feature), "effect")
    return hot_join(df, effect_lookup, [feature], "left").fillna(0.0, "effect")


def _model_columns(feature: str, value: Column, effect: Column) -> list[Column]:
    return [
        F.lit(feature).alias("feature"),
        value.alias("value"),
        effect.alias("effect"),
    ]
