"""Estimate each customer's risk score from their other attributes."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from twinledger.functions.rules import DEPOSIT_BALANCE_COLUMN, LOAN_BALANCE_COLUMN
from twinledger.functions.scaling import signed_log
from twinledger.session import run_concurrently
from twinledger.sources.scratch import stage_dataframe

MEASURES = (
    DEPOSIT_BALANCE_COLUMN,
    LOAN_BALANCE_COLUMN,
    "num_loan_accounts",
    "num_product_group",
    "relationship_tenure_days",
)
CATEGORIES = (
    "tier_code",
    "customer_class",
    "age_group",
    "occupation",
    "worst_debt_group",
)
FEATURES = (*MEASURES, "worst_debt_group")

MIN_SCORED_CUSTOMERS = 20
NUM_FOLDS = 5
# Categorical features are hashed, so the model size does not depend on their cardinality.
NUM_HASH_FEATURES = 512
# Ridge penalty for a single example. It is divided by the number of training examples.
SHRINKAGE = 10_000


def estimate_scores(base: DataFrame, fallback: int) -> DataFrame:
    """Return each customer's `risk_score` and an out-of-fold `estimated_score`.

    Customers are assigned to folds by id, and each fold is scored by a ridge regression trained on the
    others. Estimates are null if too few customers have a score. If one fold contains all scored
    customers, it has no training data and gets `fallback`.
    """
    examples = stage_dataframe(_build_examples(base))
    scored_counts = dict(examples.groupBy("fold").agg(F.count("risk_score")).collect())
    if sum(scored_counts.values()) < MIN_SCORED_CUSTOMERS:
        return examples.selectExpr(
            "customer_id", "risk_score", "double(NULL) AS estimated_score"
        )
    train_counts = {
        fold: num_train
        for fold, count in scored_counts.items()
        if (num_train := sum(scored_counts.values()) - count)
    }

    def fit_excluding_fold(fold: int) -> LinearRegressionModel:
        ridge = LinearRegression(
            labelCol="risk_score",
            predictionCol=f"estimate_{fold}",
            solver="normal",
            regParam=SHRINKAGE / train_counts[fold],
        )
        return ridge.fit(examples.filter(f"fold <> {fold} AND risk_score IS NOT NULL"))

    predictions = examples
    for model in run_concurrently(base.sparkSession, fit_excluding_fold, train_counts):
        predictions = model.transform(predictions)
    when_clauses = " ".join(
        f"WHEN {fold} THEN round(estimate_{fold}, 4)" for fold in train_counts
    )
    estimate_expr = f"CASE fold {when_clauses} ELSE {fallback} END AS estimated_score"
    return predictions.selectExpr("customer_id", "risk_score", estimate_expr)


def _build_examples(base: DataFrame) -> DataFrame:
    examples = base.select(
        "customer_id",
        "risk_score",
        expr(f"pmod(xxhash64(customer_id), {NUM_FOLDS}) AS fold"),
        *(signed_log(name).alias(name) for name in MEASURES),
        *(
            expr(f"coalesce(lower(trim(string({name}))), '') AS {name}")
            for name in CATEGORIES
        ),
    )
    hasher = FeatureHasher(
        inputCols=list(CATEGORIES),
        outputCol="categories",
        numFeatures=NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*MEASURES, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples)).select(
        "customer_id", "risk_score", "fold", "features"
    )
