"""Regularized regression on categorical predictors.

Examples with identical predictors are pre-aggregated into one weighted row. This leaves the fit unchanged
and lets each optimizer iteration scan the aggregated rows instead of all examples.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cohortlake.functions.expressions import aliased_columns
from cohortlake.sources.scratch import materialize

# Regularization strength: each coefficient shrinks towards 0 as if this many extra examples had shown no effect.
PRIOR_EXAMPLES = 20


def _terms(predictors: Mapping[str, str]) -> str:
    """Return SQL that encodes each predictor as a token such as ``plan=2``. Null is its own category."""
    tokens = (
        f"concat_ws('=', '{name}', CAST({sql} AS STRING))"
        for name, sql in predictors.items()
    )
    return f"array({', '.join(tokens)}) AS _terms"


@dataclass(frozen=True)
class Regression:
    """A fitted model. Predicts ``baseline`` for all rows if the mean training label didn't vary by predictor values."""

    predictors: Mapping[str, str]
    baseline: float
    stages: PipelineModel | None

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction, which is never null, as ``output_column``."""
        if self.stages is None:
            return df.selectExpr("*", f"double('{self.baseline}') AS {output_column}")
        scored = self.stages.transform(df.selectExpr("*", _terms(self.predictors)))
        prediction = (
            vector_to_array(scored.probability)[1]
            if "probability" in scored.columns
            else scored.prediction
        )
        return scored.select(*df.columns, prediction.alias(output_column))


def fit(
    examples: DataFrame, label: str, predictors: Mapping[str, str], family: str
) -> Regression:
    """Fit a ``binomial`` or ``gaussian`` model. ``label`` needs an exact numeric type so its sums are deterministic.

    Predictors are one-hot encoded, with one coefficient per value. L-BFGS stores only a few vectors of that length.
    """
    grouped = materialize(
        examples.selectExpr(_terms(predictors), f"{label} AS label")
        .groupBy("_terms")
        .agg(
            *aliased_columns(
                weight="count(*)",
                total="sum(label)",
                label="double(sum(label)) / count(*)",
            )
        ),
        "cells",
    )
    (stats,) = grouped.agg(
        *aliased_columns(
            size="sum(weight)",
            mean="double(sum(total)) / sum(weight)",
            varies="min(label) < max(label)",
        )
    ).collect()
    if not stats.varies:
        return Regression(predictors, stats.mean or 0.0, None)

    # Drop terms present in every example, since they are collinear with the intercept.
    term_counts = (
        grouped.selectExpr("explode(_terms) AS term", "weight")
        .groupBy("term")
        .agg(*aliased_columns(uses="sum(weight)"))
    )
    vocabulary = sorted(
        row.term for row in term_counts.filter(f"uses < {stats.size}").collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "_terms", "features")
    params = {
        "weightCol": "weight",
        "regParam": PRIOR_EXAMPLES / stats.size,
        "tol": 1e-8,
    }
    if family == "binomial":
        weighted_labels = "stack(2, 1D, total, 0D, weight - total) AS (label, weight)"
        estimator = LogisticRegression(**params)
        grouped = grouped.selectExpr("_terms", weighted_labels).filter("weight > 0")
    else:
        estimator = LinearRegression(solver="l-bfgs", **params)
    return Regression(
        predictors,
        stats.mean,
        PipelineModel([encoder, estimator.fit(encoder.transform(grouped))]),
    )
