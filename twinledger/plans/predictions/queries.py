"""Customer models, each returning output that supports model evaluation."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinledger.models import backtest, clusters, examples, next_product, risk_score
from twinledger.plans.run import Run, SegmentationRun
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.published import create_empty_df, publish_dataset
from twinledger.sources.schemas import DEPOSIT, LOAN
from twinledger.sources.scratch import Scratch, resolve_output_folder, stage_dataframe

logger = logging.getLogger(__name__)

PREDICTION_SCHEMA = {
    "customer_id": "bigint",
    "outcome": "boolean",
    "probability": "double",
}


def customer_clusters(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 8,
) -> DataFrame:
    """Cluster customers into `k` segments by balances, products and tenure."""
    return clusters.cluster_customers(
        SegmentationRun(spark, location, settings).base(clusters.FEATURES), k
    )


def bad_debt_model(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Return bad debt predictions for performing borrowers as of three closing dates ago, with actual outcomes.

    Writes predictions to `bad_debt` and evaluation metrics to `bad_debt_quality` under `output`.
    """
    run = SegmentationRun(spark, location, settings)
    return _run_backtest(run, _borrower_examples, "bad_debt", "went_bad", output)


def deposit_attrition_model(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Predict who would withdraw most of their deposits as of three closing dates ago, alongside actual outcomes.

    Writes predictions to `deposit_attrition` and evaluation metrics to `deposit_attrition_quality` under `output`.
    """
    run = SegmentationRun(spark, location, settings)
    return _run_backtest(
        run, _depositor_examples, "deposit_attrition", "withdrew", output
    )


def risk_score_model(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate an out-of-sample risk score for every customer, so unscored customers can also be reviewed."""
    base = SegmentationRun(spark, location, settings).base(risk_score.FEATURES)
    return risk_score.estimate_scores(
        base, fallback=settings.thresholds.lowest_safe_score
    )


def next_product_model(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend each account holder's most likely next products, holding out their latest product for evaluation."""
    baskets = stage_dataframe(
        next_product.hold_out_latest_product(
            SegmentationRun(spark, location, settings).reported()
        )
    )
    offers = next_product.recommend(baskets, settings.care.offers_per_customer)
    return offers.select(
        "customer_id", "offer_rank", "product_code", "score", "hidden_product"
    )


def _run_backtest(
    run: Run,
    build_examples: Callable[[Run], DataFrame],
    model_name: str,
    outcome_column: str,
    output: str | None,
) -> DataFrame:
    folder = resolve_output_folder(run.spark, output, model_name)
    split = backtest.Split.of(run.closing_dates)
    with Scratch(run.spark) as scratch:
        predictions = (
            backtest.predict(build_examples(run), split, scratch)
            if split
            else create_empty_df(run.spark, PREDICTION_SCHEMA)
        )
        published_predictions = publish_dataset(
            predictions.withColumnRenamed("outcome", outcome_column), folder, model_name
        )
    metrics = publish_dataset(
        backtest.quality(
            published_predictions.withColumnRenamed(outcome_column, "outcome")
        ),
        folder,
        f"{model_name}_quality",
    )
    logger.info("%s model on the test period: %s", model_name, metrics.first().asDict())
    return published_predictions


def _borrower_examples(run: Run) -> DataFrame:
    loans = run.history([LOAN], masters=["customers"])
    return examples.bad_debt_examples(
        run.bank["customers"], loans, run.closing_dates, run.settings.thresholds
    )


def _depositor_examples(run: Run) -> DataFrame:
    deposits = run.history([DEPOSIT], masters=["customers"])
    return examples.attrition_examples(
        run.bank["customers"], deposits, run.closing_dates, run.settings.thresholds
    )
