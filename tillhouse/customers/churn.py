"""Churn labelling, model training, scoring and evaluation."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillhouse.concurrency import run_concurrently
from tillhouse.customers.features import build_buyer_features, build_customer_base
from tillhouse.functions.columns import (
    create_literal_df,
    named_columns,
    percentage,
    with_labels,
)
from tillhouse.operators import classification
from tillhouse.operators.classification import LogisticModel, fit_balanced_logistic
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import add_running_totals
from tillhouse.operators.sets import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import DimensionalModel

SEED = 42

# A customer has churned when their last order is more than this many days old.
CHURN_DAYS = 60

# Minimum data requirements for fitting a model.
MIN_SPAN_DAYS = 120
MIN_REPEAT_PCT = 10
MIN_CLASS_SIZE = 30

# Recency defines the label, so it is excluded to avoid target leakage.
_NUMERIC_FEATURES = (
    "frequency",
    "monetary",
    "avg_order_value",
    "tenure_days",
    "discount_usage_pct",
)
_ENCODED_FEATURES = {
    "age_range_enc": "age_range",
    "country_enc": "country",
    "channel_enc": "preferred_channel",
}
FEATURES = (*_NUMERIC_FEATURES, *_ENCODED_FEATURES)

_UNFITTED_MODEL = LogisticModel(
    scales={}, coefficients={}, intercept=0.0, is_fitted=False
)


@dataclass(frozen=True)
class ChurnScores:
    """A churn model and its scored customers. Both are empty if there are no customers to score."""

    model: LogisticModel
    customers: DataFrame

    @property
    def shortcoming(self) -> str | None:
        """The reason no model was fitted even though ``assess_feasibility`` passed, or None if one was."""
        if self.model.is_fitted:
            return None
        if not self.model.coefficients:
            return "no buyer has an age range"
        return "the training buyers, who all need an age range, are of one class"


def assess_feasibility(base_df: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return a one-row summary of ``build_customer_base`` output, including whether it can support a churn model."""
    # One row per last purchase date, so the unpartitioned window below stays small.
    by_last_purchase_df = (
        base_df.groupBy("last_purchase_date")
        .agg(
            *named_columns(
                n="count(*)",
                repeaters="count_if(frequency >= 2)",
                first_day="min(first_purchase_date)",
            )
        )
        .select(
            "*",
            *named_columns(
                recency="datediff(max(last_purchase_date) OVER (), last_purchase_date) + 1"
            ),
        )
    )
    active_sql = "coalesce(sum(if(recency IS NULL, 0, n)), 0)"
    repeat_sql = "coalesce(sum(repeaters), 0)"
    churned_sql = f"coalesce(sum(if(recency > {int(churn_days)}, n, 0)), 0)"
    span_sql = "datediff(max(last_purchase_date), min(first_day))"
    feasible_sql = f"({span_sql} >= {MIN_SPAN_DAYS} AND {repeat_sql} * 100 >= {active_sql} * {MIN_REPEAT_PCT}) IS TRUE"
    return by_last_purchase_df.agg(
        *named_columns(
            min_sale_date="min(first_day)",
            max_sale_date="max(last_purchase_date)",
            span_days=span_sql,
            snapshot_date="date_add(max(last_purchase_date), 1)",
            total_customers="coalesce(sum(n), 0)",
            active_customers=active_sql,
            inactive_customers=f"coalesce(sum(n), 0) - {active_sql}",
            repeat_customers=repeat_sql,
            repeat_pct=percentage(repeat_sql, active_sql),
            churned_customers=churned_sql,
            churn_pct=percentage(churned_sql, active_sql),
            churn_feasible=feasible_sql,
            can_model=f"{feasible_sql} AND least({churned_sql}, {active_sql} - {churned_sql}) >= {MIN_CLASS_SIZE}",
        )
    )


def get_infeasibility_reason(summary: Row) -> str | None:
    """Return the reason an ``assess_feasibility`` row rules out a model, or None if it does not."""
    if summary.can_model:
        return None
    if not summary.active_customers:
        return "there are no orders"
    if summary.span_days < MIN_SPAN_DAYS:
        return (
            f"the orders span {summary.span_days} days, and {MIN_SPAN_DAYS} are needed"
        )
    if not summary.churn_feasible:
        return f"{summary.repeat_pct:.1f}% of the buyers came back, and {MIN_REPEAT_PCT}% are needed"
    return f"{summary.churned_customers} of {summary.active_customers} buyers churned; each class needs {MIN_CLASS_SIZE}"


def churn_features(features: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Build the label and eight features for buyers with an age range. Categories are indexed from 0 in name order."""
    encoded_df = eligible_df = features.filter("age_range IS NOT NULL")
    categories_df = eligible_df.selectExpr(
        f"posexplode(array({', '.join(_ENCODED_FEATURES.values())})) AS (slot, value)",
        "1 AS n",
    )
    codes_df = materialize(
        add_running_totals(categories_df.distinct(), ["value"], ["n"], ["slot"])
    )
    for index, (encoded_col, source_col) in enumerate(_ENCODED_FEATURES.items()):
        lookup_df = codes_df.filter(f"slot = {index}").select(
            *named_columns(**{source_col: "value", encoded_col: "int(running_n - 1)"})
        )
        encoded_df = skew_aware_join(
            encoded_df, lookup_df, source_col, left_keys=eligible_df
        )
    return encoded_df.select(
        "customer_id",
        *FEATURES,
        *named_columns(churn=f"int(recency_days > {int(churn_days)})"),
    )


def prepare(
    model: DimensionalModel, churn_days: int = CHURN_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Compute ``assess_feasibility`` and ``churn_features`` from a single pass over the orders."""
    base_df = materialize(build_customer_base(model))
    return assess_feasibility(base_df, churn_days), churn_features(
        build_buyer_features(base_df), churn_days
    )


def split(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a seeded, stratified train/test ``split`` column to ``churn_features`` output."""
    return classification.stratified_split(
        examples, "churn", "customer_id", test_fraction, seed
    )


def score(
    examples: DataFrame, can_model: bool, test_fraction: float = 0.2, seed: int = SEED
) -> ChurnScores:
    """Fit a model on the training split of ``churn_features`` output and score both splits."""
    split_df = split(examples.filter(lit(can_model)), test_fraction, seed)
    model = (
        _UNFITTED_MODEL
        if split_df.isEmpty()
        else fit_balanced_logistic(
            split_df.filter("split = 'train'"), FEATURES, "churn"
        )
    )
    scored_df = split_df.select(
        "customer_id",
        "churn",
        "split",
        *named_columns(churn_probability=model.probability),
    )
    return ChurnScores(
        model,
        scored_df.select(
            "*", *named_columns(predicted_churn="int(churn_probability > 0.5)")
        ),
    )


def metrics(scores: ChurnScores) -> DataFrame:
    """Compute precision, recall, F1, accuracy and ROC AUC on the test set."""
    test_df = scores.customers.filter("split = 'test'")
    return classification.classification_report(
        test_df, "churn", "predicted_churn", "churn_probability", ("active", "churned")
    )


def coefficients(scores: ChurnScores) -> DataFrame:
    """Rank features by absolute coefficient, including the scaling and intercept needed to reproduce a score."""
    model = scores.model
    ranked_features = sorted(
        model.coefficients.items(), key=lambda item: (-abs(item[1]), item[0])
    )
    rows = (
        {
            "feature": feature,
            "position": position,
            "coefficient": coefficient,
            "abs_coefficient": abs(coefficient),
            "train_mean": model.scales[feature].mean,
            "train_scale": model.scales[feature].divisor,
            "intercept": model.intercept,
        }
        for position, (feature, coefficient) in enumerate(ranked_features, 1)
    )
    numeric_fields = "coefficient DOUBLE, abs_coefficient DOUBLE, train_mean DOUBLE, train_scale DOUBLE, intercept DOUBLE"
    return create_literal_df(
        scores.customers.sparkSession,
        rows,
        f"feature STRING, position INT, {numeric_fields}",
    )


def cross_validate(
    examples: DataFrame, can_model: bool, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute ROC AUC for each stratified fold, fitting both the scaling and the model on the other folds.

    The AUC is null if either the held-out fold or its training set is missing a class.
    """
    folds_df = classification.stratified_folds(
        examples.filter(lit(can_model)), "churn", "customer_id", folds, seed
    )
    fold_ids = range(1, folds + 1) if can_model else ()
    train_dfs = (folds_df.filter(f"fold <> {fold}") for fold in fold_ids)
    models = run_concurrently(
        partial(fit_balanced_logistic, train_df, FEATURES, "churn")
        for train_df in train_dfs
    )
    scored_df = union_all(
        folds_df.filter(f"fold = {index + 1}").select(
            "churn", *named_columns(slot="fold - 1", probability=model.probability)
        )
        for index, model in enumerate(models or [_UNFITTED_MODEL])
    )
    fold_labels = [
        {"fold": fold, "is_fitted": model.is_fitted}
        for fold, model in zip(fold_ids, models)
    ]
    auc_df = classification.roc_auc(scored_df, "churn", "probability", ["slot"])
    fold_metrics_df = with_labels(
        auc_df, "slot", fold_labels, "fold INT, is_fitted BOOLEAN"
    ).select(
        "fold",
        *named_columns(
            test_rows="coalesce(total, 0)", test_churned="coalesce(positives, 0)"
        ),
        *named_columns(roc_auc="if(is_fitted, roc_auc, NULL)"),
    )
    # The unpartitioned windows cover only one row per fold.
    return fold_metrics_df.select(
        "*",
        *named_columns(
            mean_auc="avg(roc_auc) OVER ()", std_auc="stddev_pop(roc_auc) OVER ()"
        ),
    )
