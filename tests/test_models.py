"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import make_account, balance, customer, rows, run_sql, write_bank
from twinledger.models.clusters import FEATURES
from twinledger.plans.predictions.queries import (
    bad_debt_model,
    customer_clusters,
    deposit_attrition_model,
    next_product_model,
    risk_score_model,
)
from twinledger.sources.schemas import TABLE_SCHEMAS
from twinledger.sql_specs import load_sql_spec

BACKTESTS = {"bad_debt": bad_debt_model, "deposit_attrition": deposit_attrition_model}


def read_tables(bank: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(bank, f"{name}.parquet")).to_pylist()
        for name in TABLE_SCHEMAS
    }


@pytest.mark.parametrize("name", BACKTESTS)
def test_backtest_meets_auc_and_calibration_targets_and_writes_metrics(
    spark, large_sample, tmp_path, name
):
    result = rows(BACKTESTS[name](spark, large_sample, output=tmp_path))
    assert [row[:2] for row in result] == sorted(
        run_sql(large_sample, load_sql_spec(f"{name}_outcomes")).fetchall()
    )

    _, labels, probabilities = map(np.array, zip(*result, strict=True))
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert auc >= 0.75
    assert 0.7 <= probabilities.mean() / labels.mean() <= 1.4
    metrics = spark.read.parquet(str(tmp_path / f"{name}_quality")).first()
    assert (metrics.customers, metrics.roc_auc) == (
        len(result),
        pytest.approx(auc, abs=0.002),
    )


@pytest.mark.parametrize("name", BACKTESTS)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_sample, tmp_path, name
):
    ((cutoff, _),) = run_sql(small_sample, load_sql_spec("test_period")).fetchall()
    tables = read_tables(small_sample)
    for row in tables["customers"]:
        row["status"] = "Closed"
    for row in tables["deposit_balances"] + tables["loan_balances"]:
        if row["snapshot_date"] > cutoff:
            row |= {"balance": None, "avg_balance_quarter": None, "debt_group": 5}
    for row in tables["deposit_accounts"] + tables["loan_accounts"]:
        if row["close_date"] and row["close_date"] > cutoff:
            row["close_date"] = None

    original = np.array(rows(BACKTESTS[name](spark, small_sample)))
    altered = np.array(rows(BACKTESTS[name](spark, write_bank(tmp_path, **tables))))
    assert altered[:, 1].mean() > 0.8 > 0.2 > original[:, 1].mean()
    assert altered[:, ::2] == pytest.approx(original[:, ::2], abs=1e-9)


def test_backtest_runs_after_session_has_used_an_observation(spark, awkward_bank):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert rows(BACKTESTS["bad_debt"](spark, awkward_bank))


@pytest.mark.parametrize("name", BACKTESTS)
def test_backtest_handles_edge_case_rows(spark, awkward_bank, name):
    result = rows(BACKTESTS[name](spark, awkward_bank))
    assert [row[:2] for row in result] == sorted(
        run_sql(awkward_bank, load_sql_spec(f"{name}_outcomes")).fetchall()
    )
    assert all(0 <= probability <= 1 for *_, probability in result)


@pytest.mark.parametrize("name", BACKTESTS)
@pytest.mark.parametrize(("months", "expected"), [(6, []), (7, [(1, False, 1 / 3)])])
def test_backtest_requires_seven_monthly_snapshots_but_not_both_classes(
    spark, tmp_path, name, months, expected
):
    balances = [
        balance(date(2025, month, 28), "A", 5) for month in range(1, months + 1)
    ]
    account_tables = dict.fromkeys(
        ["deposit_accounts", "loan_accounts"], (make_account("A", 1),)
    )
    bank = write_bank(
        tmp_path,
        customers=[customer(1)],
        deposit_balances=balances,
        loan_balances=balances,
        **account_tables,
    )
    assert rows(BACKTESTS[name](spark, bank)) == expected


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def converged_cost(points: np.ndarray, seed: int) -> float:
    """Return the within-cluster sum of squares for k=8 after k-means++ initialization and Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 8:
        min_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
        )
    for _ in range(100):
        centroids = cluster_means(
            points, squared_distances(points, centroids).argmin(axis=1)
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize(
    "bank", ["small_sample", "sample", "large_sample", "awkward_bank"]
)
def test_clustering_cost_is_close_to_best_of_ten_reference_runs(spark, request, bank):
    bank_path = request.getfixturevalue(bank)
    sql = f"SELECT {', '.join(FEATURES)} FROM ({load_sql_spec('customer_base')}) ORDER BY customer_id"
    features = np.array(run_sql(bank_path, sql).fetchall(), dtype=float)
    log_features = np.sign(features) * np.log1p(np.abs(features))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    _, labels, distances = map(
        np.array, zip(*rows(customer_clusters(spark, bank_path)), strict=True)
    )
    assert set(labels) == set(range(8))
    centroid_distances = squared_distances(points, cluster_means(points, labels))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-7
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances.sum() <= 1.2 * min(
        converged_cost(points, seed) for seed in range(10)
    )


def test_clustering_is_independent_of_input_order(spark, sample, tmp_path):
    reversed_bank = write_bank(
        tmp_path, **{name: table[::-1] for name, table in read_tables(sample).items()}
    )
    first, second = (
        rows(customer_clusters(spark, bank), "customer_id", "cluster")
        for bank in (sample, reversed_bank)
    )
    assert first == second


def test_identical_customers_form_one_cluster(spark, tmp_path):
    bank = write_bank(tmp_path, customers=[customer(1), customer(2)])
    assert rows(customer_clusters(spark, bank)) == [(1, 0, 0.0), (2, 0, 0.0)]


@pytest.mark.parametrize("bank", ["sample", "large_sample"])
def test_risk_score_rmse_beats_mean_baseline(spark, request, bank):
    result = risk_score_model(spark, request.getfixturevalue(bank)).toPandas()
    assert result.estimated_score.notna().all()
    scored = result.dropna()
    assert np.sqrt(
        ((scored.estimated_score - scored.risk_score) ** 2).mean()
    ) <= 0.95 * scored.risk_score.std(ddof=0)


def test_customer_risk_score_does_not_leak_into_own_estimate(
    spark, awkward_bank, tmp_path
):
    tables = read_tables(awkward_bank)
    modified_row = next(row for row in tables["customers"] if row["risk_score"])
    modified_row["risk_score"] += 5000
    before, after = (
        dict(rows(risk_score_model(spark, bank), "customer_id", "estimated_score"))
        for bank in (awkward_bank, write_bank(tmp_path, **tables))
    )
    assert None not in before.values()
    assert after[modified_row["customer_id"]] == pytest.approx(
        before[modified_row["customer_id"]], abs=1e-9
    )
    assert after != pytest.approx(before)


@pytest.mark.parametrize(("scored", "estimate"), [(19, None), (20, 700)])
def test_risk_score_model_requires_twenty_scored_customers(
    spark, tmp_path, scored, estimate
):
    bank = write_bank(
        tmp_path,
        customers=[customer(i, 700 if i < scored else None) for i in range(25)],
    )
    assert (
        rows(risk_score_model(spark, bank), "estimated_score")
        == [(pytest.approx(estimate),)] * 25
    )


@pytest.mark.parametrize(
    ("bank", "lift"), [("sample", 1.25), ("large_sample", 1.5), ("awkward_bank", 0)]
)
def test_recommendation_hit_rate_beats_popularity_baseline(spark, request, bank, lift):
    bank_path = request.getfixturevalue(bank)
    holdings = run_sql(bank_path, load_sql_spec("visible_holdings")).fetchall()
    popularity = Counter(code for _, visible, _ in holdings for code in visible)
    by_popularity = sorted(popularity, key=lambda code: (-popularity[code], code))
    offers = defaultdict(list)
    for customer_id, *offer in rows(next_product_model(spark, bank_path)):
        offers[customer_id].append(offer)

    hits = baseline_hits = 0
    for customer_id, visible, held_out in holdings:
        candidates = [code for code in by_popularity if code not in visible]
        ranks, codes, scores, held_out_codes = zip(
            *offers.pop(customer_id), strict=True
        )
        assert ranks == (1, 2, 3)[: len(candidates)]
        assert len(set(codes) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        assert set(held_out_codes) == {held_out}
        hits += held_out in codes
        baseline_hits += held_out in candidates[:3]
    assert not offers
    assert hits >= lift * baseline_hits


def test_recommendations_ignore_duplicates_and_row_order(spark, small_sample, tmp_path):
    tables = read_tables(small_sample)
    tables |= {
        name: tables[name][::-1] * 2 for name in ("deposit_accounts", "loan_balances")
    }
    duplicated_bank = write_bank(tmp_path, **tables)
    assert rows(next_product_model(spark, duplicated_bank)) == rows(
        next_product_model(spark, small_sample)
    )


@pytest.mark.parametrize(
    "model",
    [customer_clusters, risk_score_model, next_product_model, *BACKTESTS.values()],
)
def test_empty_input_returns_no_rows(spark, empty_bank, model):
    assert model(spark, empty_bank).collect() == []
