"""Predict a row's owner from a few categorical features.

The backoff model is a hierarchy of count tables over increasingly long prefixes of the features.
Each level's label frequencies are smoothed towards those of the previous level, so a rare
combination backs off to its more predictive features. Unlike naive Bayes, this doesn't double-count
correlated features, which keeps the confidence well calibrated. Training takes one aggregation over
the rows, and prediction takes one lookup join per feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.operators.joins import lookup_join
from carveout.sources.scratch import materialize

# Pseudo-count: the weight, in rows, that each level gives to the previous level's distribution.
SMOOTHING = 2.0

_LABEL = "__label"
_COUNT = "__count"
_CONTEXT = "__context"


@dataclass(frozen=True)
class BackoffModel:
    """Label counts per combination of the feature columns in ``clues``.

    Features are ordered from most to least predictive. Null is treated as its own category.
    """

    clues: tuple[str, ...]
    counts: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "BackoffModel":
        """Fit the model on the rows with a non-null label."""
        counts_df = (
            df.filter(column(label_col).isNotNull())
            .groupBy(*map(column, feature_cols), column(label_col).alias(_LABEL))
            .agg(F.count("*").alias(_COUNT))
        )
        return cls(tuple(feature_cols), materialize(counts_df, "model"))

    def predict(
        self, df: DataFrame, label_col: str, confidence_col: str = "confidence"
    ) -> DataFrame:
        """Add the most likely label and its probability, using the longest known feature prefix."""
        prior_df = self._histograms(0).select(
            F.transform_values(
                "seen", lambda _, label_count: label_count / F.col("total")
            ).alias("odds")
        )
        prediction_cols = {"__guess_0": prior_df.select(_argmax_odds("odds")).scalar()}
        df = df.withColumns(prediction_cols)
        level_df = None
        for depth in range(1, len(self.clues) + 1):
            level_df = self._smoothed(depth, level_df, prior_df)
            col_name = f"__guess_{depth}"
            prediction_cols[col_name] = F.col(col_name)
            df = lookup_join(
                df.withColumn(_CONTEXT, self._context(depth)),
                level_df.select(
                    self._context(depth).alias(_CONTEXT),
                    _argmax_odds("odds").alias(col_name),
                ),
                [_CONTEXT],
            )
        prediction = F.coalesce(*reversed(prediction_cols))
        predicted_df = df.withColumns(
            {label_col: prediction["label"], confidence_col: prediction["probability"]}
        )
        return predicted_df.drop(_CONTEXT, *prediction_cols)

    def _context(self, depth: int) -> Column:
        return F.struct(*map(column, self.clues[:depth]))

    def _histograms(self, depth: int) -> DataFrame:
        """Return label counts (``seen``) and their ``total`` by the first ``depth`` features."""
        feature_cols = [column(feature) for feature in self.clues[:depth]]
        label_counts = F.map_from_entries(F.collect_list(F.struct(_LABEL, _COUNT)))
        return (
            self.counts.groupBy(*feature_cols, _LABEL)
            .agg(F.sum(_COUNT).alias(_COUNT))
            .groupBy(*feature_cols)
            .agg(label_counts.alias("seen"), F.sum(_COUNT).alias("total"))
        )

    def _smoothed(
        self, depth: int, backoff_df: DataFrame | None, prior_df: DataFrame
    ) -> DataFrame:
        """Return smoothed label probabilities (``odds``) by the first ``depth`` features."""
        level_df = self._histograms(depth)
        if backoff_df is None:
            level_df = level_df.withColumn("odds", prior_df.scalar())
        else:
            context = self._context(depth - 1).alias(_CONTEXT)
            level_df = lookup_join(
                level_df.select("*", context),
                backoff_df.select(context, "odds"),
                [_CONTEXT],
            )

        def smooth_probability(label: Column, backoff_prob: Column) -> Column:
            label_count = F.zeroifnull(F.try_element_at("seen", label))
            return (label_count + SMOOTHING * backoff_prob) / (
                F.col("total") + SMOOTHING
            )

        return level_df.select(
            *map(column, self.clues[:depth]),
            F.transform_values("odds", smooth_probability).alias("odds"),
        )


def _argmax_odds(probabilities_col: str) -> Column:
    def to_sort_key(entry: Column) -> Column:
        return F.struct(
            entry["value"].alias("probability"), entry["key"].alias("label")
        )

    return F.array_max(F.transform(F.map_entries(probabilities_col), to_sort_key))
