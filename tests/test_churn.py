"""Validate the churn model against reference implementations of a Newton solver and pairwise AUC."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import collect_sorted_rows
from tillhouse.customers import churn
from tillhouse.jobs import analysis
from tillhouse.operators import classification
from tillhouse.plans import customers as plans
from tillhouse.plans.inputs import model
from tillhouse.sources.lake import Lake

FEATURES = list(churn.FEATURES)


def reference_probabilities(train, rows, features=FEATURES):
    def build_design_matrix(pdf):
        scaled = (pdf[features] - train[features].mean()) / train[features].std(
            ddof=0
        ).replace(0, 1)
        return scaled.assign(intercept=1).to_numpy()

    x = build_design_matrix(train)
    y = train.churn.to_numpy()
    weights = len(y) / (2 * np.bincount(y))[y]
    penalty = np.diag([1] * len(features) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = (1 + np.tanh(x @ beta / 2)) / 2
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return (1 + np.tanh(build_design_matrix(rows) @ beta / 2)) / 2


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2


@pytest.fixture(scope="module")
def reports(spark, sample_dir, tmp_path_factory):
    return analysis.score_churn(
        Lake(spark, tmp_path_factory.mktemp("lake")), model(spark, sample_dir), folds=5
    )


@pytest.fixture(scope="module")
def scored(reports, stated):
    features_pdf = stated.sql(
        "SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM churn_features"
    ).df()
    return features_pdf.merge(
        reports["churn_scores"].toPandas(), how="outer", validate="1:1"
    )


def test_split_is_stratified_and_independent_of_partitioning(
    spark, sample_dir, scored, as_if_large
):
    for _, rows in scored.groupby("churn"):
        assert abs((rows.split == "test").sum() - 0.2 * len(rows)) < 1
    expected = sorted(zip(scored.customer_id, scored.split))
    assert (
        collect_sorted_rows(
            plans.churn_split(spark, sample_dir), "customer_id", "split"
        )
        == expected
    )


def test_scores_match_reference_model_fit_on_training_set(scored):
    expected = reference_probabilities(scored[scored.split == "train"], scored)
    assert scored.churn_probability.tolist() == approx(expected, abs=1e-3)
    assert (scored.predicted_churn == (scored.churn_probability > 0.5)).all()


def test_coefficients_reproduce_scores(reports, scored):
    coefs = (
        reports["churn_coefficients"]
        .toPandas()
        .sort_values("position")
        .set_index("feature")
    )
    assert (
        coefs.abs_coefficient.is_monotonic_decreasing
        and coefs.position.tolist() == list(range(1, 9))
    )
    standardised = (scored[coefs.index] - coefs.train_mean) / coefs.train_scale
    log_odds = standardised @ coefs.coefficient + coefs.intercept.iloc[0]
    assert scored.churn_probability.tolist() == approx((1 + np.tanh(log_odds / 2)) / 2)


def test_metrics_are_computed_on_test_set(reports, scored):
    test = scored[scored.split == "test"]
    metrics = reports["churn_metrics"].toPandas().set_index("label")
    true_positives = (test.churn & test.predicted_churn).sum()
    assert metrics.precision["churned"] == approx(
        true_positives / test.predicted_churn.sum()
    )
    assert metrics.recall["churned"] == approx(true_positives / test.churn.sum())
    assert metrics.f1["macro"] == approx(metrics.f1[["active", "churned"]].mean())
    accuracy = (test.churn == test.predicted_churn).mean()
    assert [metrics.recall["weighted"], *metrics.accuracy] == approx([accuracy] * 5)
    assert metrics.roc_auc.tolist() == approx(
        [pairwise_auc(test.churn, test.churn_probability)] * 4
    )


def test_cross_validation_uses_out_of_fold_predictions(
    spark, sample_dir, reports, scored
):
    features_df = plans.churn_features(spark, sample_dir)
    folds_df = classification.stratified_folds(
        features_df, "churn", "customer_id", 5, churn.SEED
    )
    rows = scored.merge(folds_df.select("customer_id", "fold").toPandas())
    sizes = pd.crosstab(rows.fold, rows.churn)
    assert (sizes.max() - sizes.min()).max() <= 1
    folds = rows.groupby("fold")
    aucs = [
        pairwise_auc(test.churn, reference_probabilities(rows[rows.fold != fold], test))
        for fold, test in folds
    ]
    actual = reports["churn_cross_validation"].toPandas().sort_values("fold")
    assert (
        actual.test_rows.tolist() == sizes.sum(axis=1).tolist()
        and actual.test_churned.tolist() == sizes[1].tolist()
    )
    assert actual.roc_auc.tolist() == approx(aucs, abs=1e-3)
    assert (actual.mean_auc.iloc[0], actual.std_auc.iloc[0]) == approx(
        (actual.roc_auc.mean(), actual.roc_auc.std(ddof=0))
    )


@pytest.mark.parametrize("noise", [1.0, 0.0])
def test_model_recovers_synthetic_signal_on_test_set(spark, noise):
    rng = np.random.default_rng(8)
    features = ["signal", "junk", "flat"]
    rows = pd.DataFrame(
        {"signal": rng.normal(50, 9, 900), "junk": rng.pareto(1.5, 900), "flat": 0.1}
    )
    rows["churn"] = (rows.signal + noise * rng.normal(0, 3, 900) > 58).astype(int)
    train, test = rows[:700], rows[700:]
    fitted = classification.fit_balanced_logistic(
        spark.createDataFrame(train), features, "churn"
    )
    scores = [
        p
        for (p,) in spark.createDataFrame(test).selectExpr(fitted.probability).collect()
    ]
    assert scores == approx(reference_probabilities(train, test, features), abs=1e-3)
    assert pairwise_auc(test.churn, scores) > 0.95 and fitted.coefficients["flat"] == 0


def test_metrics_handle_tied_scores_and_unpredicted_class(spark, as_if_large):
    df = spark.createDataFrame(
        [(0, 0, 0.1), (0, 0, 0.3), (1, 0, 0.3), (1, 0, 0.4)],
        "y INT, guess INT, p DOUBLE",
    )
    report = classification.classification_report(df, "y", "guess", "p", ("no", "yes"))
    assert collect_sorted_rows(report.where("label = 'yes'")) == [
        ("yes", 2, 0, 0, 0, 0, 0, 0.5, 0.875)
    ]
    assert classification.roc_auc(df.where("y = 1"), "y", "p").first().roc_auc is None


def test_sixty_day_churn_threshold_is_exclusive_and_short_history_skips_training(
    spark, shop, tmp_path
):
    for n, day in enumerate(["2024-06-30", "2024-05-02", "2024-05-01"]):
        shop.add("customers", customer_id=n).add(
            "sales", sale_id=n, customer_id=n, sale_date=day
        )
    raw_dir = shop.write(tmp_path / "raw")
    assert collect_sorted_rows(
        plans.churn_features(spark, raw_dir), "customer_id", "churn"
    ) == [(0, 0), (1, 0), (2, 1)]

    reports = dict(
        analysis.score_churn(
            Lake(spark, tmp_path / "lake"), model(spark, raw_dir), folds=5
        )
    )
    assert "span 60 days" in reports.pop("churn_feasibility").first().skipped_because
    assert [report.count() for report in reports.values()] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("churned", "active", "reason", "areas"),
    [
        (0, 0, "no buyer has", 0),
        (0, 40, "one class", 0),
        (3, 0, "one class", 0),
        (1, 40, "", 0),
        (3, 40, "", 3),
    ],
)
def test_scoring_handles_too_few_buyers_with_known_age(
    spark, shop, tmp_path, churned, active, reason, areas
):
    for n in range(80):
        has_age, day = (
            (n < churned, "2024-01-05") if n < 40 else (n - 40 < active, "2024-12-01")
        )
        shop.add("customers", customer_id=n, age_range="25-34" if has_age else "")
        shop.add("sales", copies=2, sale_id=n, customer_id=n, sale_date=day)
    reports = analysis.score_churn(
        Lake(spark, tmp_path / "lake"),
        model(spark, shop.write(tmp_path / "raw")),
        folds=5,
    )

    feasibility = reports["churn_feasibility"].first()
    num_buyers = churned + active
    scores = reports["churn_scores"].collect()
    assert feasibility.can_model and (
        reason in feasibility.skipped_because
        if reason
        else feasibility.skipped_because is None
    )
    assert len(scores) == num_buyers and reports["churn_coefficients"].count() == 8 * (
        num_buyers > 0
    )
    assert not reason or all(
        abs(row.churn_probability - row.churn) < 1e-6 for row in scores
    )
    assert reports["churn_metrics"].count() == 4 * (num_buyers >= 5)
    folds = reports["churn_cross_validation"].toPandas()
    assert (sorted(folds.fold), folds.test_rows.sum(), folds.roc_auc.count()) == (
        [1, 2, 3, 4, 5],
        num_buyers,
        areas,
    )
