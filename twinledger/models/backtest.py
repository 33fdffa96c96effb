"""Backtest an outcome model by training on earlier months and testing on the latest ones."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from twinledger.sources.scratch import Scratch

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 30
# Number of closing dates between a prediction and its outcome.
HORIZON = 3
EXAMPLE_KEYS = ("customer_id", "as_of_date", "outcome")


@dataclass(frozen=True)
class Split:
    """Time-based train/test split.

    Predictions are made on `cutoff`. Training uses examples up to `last_lesson`, whose outcomes are known by the cutoff.
    """

    last_lesson: date
    cutoff: date

    @classmethod
    def of(cls, closing_dates: Sequence[date]) -> "Split | None":
        """Build a split, or return None if the dates do not span one training horizon and one test horizon."""
        if len(closing_dates) <= 2 * HORIZON:
            return None
        return cls(closing_dates[-1 - 2 * HORIZON], closing_dates[-1 - HORIZON])


def predict(examples: DataFrame, split: Split, scratch: Scratch) -> DataFrame:
    """Fit a logistic regression and return the `outcome` and predicted `probability` of each example at the cutoff.

    Every column of `examples` outside `EXAMPLE_KEYS` is a feature. If the training set does not
    contain both classes, no model is fitted and every customer gets the smoothed base rate.
    """
    is_train = col("as_of_date") <= split.last_lesson
    is_test = col("as_of_date") == split.cutoff
    feature_exprs = [
        f"double({name})" for name in examples.columns if name not in EXAMPLE_KEYS
    ]
    examples = scratch.stage(examples.filter(is_train | is_test)).withColumns(
        {
            "features": array_to_vector(expr(f"array({', '.join(feature_exprs)})")),
            "label": expr("double(outcome)"),
        }
    )
    train_df = examples.filter(is_train)
    test_df = examples.filter(is_test)

    num_train, num_positive = train_df.selectExpr(
        "count(*)", "count_if(outcome)"
    ).first()
    if num_positive in (0, num_train):
        return test_df.select(
            "customer_id",
            "outcome",
            lit((num_positive + 1) / (num_train + 2)).alias("probability"),
        )
    model = LogisticRegression(
        regParam=0.001 + 10 / num_train, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning(
            "the model had not converged after %d iterations", MAX_ITERATIONS
        )
    # `model.transform` would serialise the session to the executors, which fails once it has observed any metric.
    terms = (
        expr(feature) * weight
        for feature, weight in zip(feature_exprs, model.coefficients.toArray().tolist())
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return test_df.select("customer_id", "outcome", probability.alias("probability"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: customer count, observed rate, mean predicted probability, Brier score and ROC AUC.

    The AUC uses probabilities rounded to four decimal places, so its window has at most 10,001 rows.
    """
    bins = predictions.groupBy(F.round("probability", 4).alias("band")).agg(
        expr("count_if(outcome) AS hits"),
        expr("count_if(NOT outcome) AS misses"),
        expr("sum(probability) AS expected"),
        expr("sum(pow(probability - int(outcome), 2)) AS squared_error"),
    )
    return bins.selectExpr(
        "*", "sum(misses) OVER (ORDER BY band) - misses / 2 AS misses_below"
    ).selectExpr(
        "coalesce(sum(hits + misses), 0) AS customers",
        "sum(hits) / sum(hits + misses) AS observed_rate",
        "sum(expected) / sum(hits + misses) AS mean_probability",
        "sum(squared_error) / sum(hits + misses) AS brier_score",
        "try_divide(sum(hits * misses_below), double(sum(hits)) * sum(misses)) AS roc_auc",
    )
