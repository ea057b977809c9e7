"""Customer value: predict each buyer's spend over a forecast horizon.

The model is trained on a historical cutoff, using orders before it to predict the spend after it.
The fitted model is then applied to the full order history.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillhouse.functions.calendar import date_literal
from tillhouse.functions.columns import money_or_zero, named_columns
from tillhouse.operators.classification import stratified_split
from tillhouse.warehouse.model import DimensionalModel

HORIZON_DAYS = 60

# Lookback windows for order counts and spend, in addition to the all-time totals.
LOOK_BACK_DAYS = (90, 270)

# Ridge penalty, expressed as the number of pseudo-observations that shrink each coefficient towards 0.
RIDGE_PENALTY = 20.0

# Above roughly this many orders, a buyer's error is scaled by order count so one trade customer cannot dominate the fit.
REGULAR_ORDERS = 10

_WINDOWS = {
    "all": "true",
    **{str(days): f"{{age}} <= {days}" for days in LOOK_BACK_DAYS},
}
_FEATURES = [
    f"{measure}_{window}" for measure in ("orders", "spend") for window in _WINDOWS
]


@dataclass(frozen=True)
class SpendModel:
    """A linear model that predicts spend from past order counts and spend, floored at 0."""

    intercept: float
    coefficients: dict[str, float]

    def estimate(self, features_col: str) -> str:
        """Return SQL for the predicted spend, given the name of a struct column of features."""
        terms = (
            f"({weight!r}D) * {features_col}.{name}"
            for name, weight in self.coefficients.items()
        )
        return f"greatest({' + '.join([f'({self.intercept!r}D)', *terms])}, 0)"


def build_spend_examples(
    model: DimensionalModel, snapshot_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build each buyer's features ``at_cutoff`` (``horizon_days`` before the snapshot) and ``at_snapshot``.

    The target, ``actual_spend``, is their spend between those dates.
    """
    cutoff_date = snapshot_date - timedelta(horizon_days)

    def build_features_sql(as_of_date: date) -> str:
        age_sql = f"datediff({date_literal(as_of_date)}, sale_date)"
        window_conditions = {
            name: f"{age_sql} > 0 AND {template.format(age=age_sql)}"
            for name, template in _WINDOWS.items()
        }
        order_aggs = (
            f"double(count_if({condition})) AS orders_{name}"
            for name, condition in window_conditions.items()
        )
        spend_aggs = (
            f"double(sum(if({condition}, total_amount, 0))) AS spend_{name}"
            for name, condition in window_conditions.items()
        )
        return f"struct({', '.join([*order_aggs, *spend_aggs])})"

    target_sql = money_or_zero(
        f"sum(total_amount) FILTER (WHERE sale_date >= {date_literal(cutoff_date)})"
    )
    aggs = named_columns(
        actual_spend=target_sql,
        at_cutoff=build_features_sql(cutoff_date),
        at_snapshot=build_features_sql(snapshot_date),
    )
    buyer_totals_df = model.orders_to_aggregate().groupBy("customer_key").agg(*aggs)
    return (
        model.customers("customer_id")
        .join(buyer_totals_df, "customer_key")
        .drop("customer_key")
    )


def fit_spend_model(train_df: DataFrame) -> SpendModel:
    """Fit a weighted ridge regression in one pass over ``build_spend_examples`` rows with an order before the cutoff."""
    terms = ["1D", *(f"at_cutoff.{name}" for name in _FEATURES), "double(actual_spend)"]
    cross_products = (
        f"sum({a} * {b} / pow(at_cutoff.orders_all + {REGULAR_ORDERS}, 2))"
        for a in terms[:-1]
        for b in terms
    )
    buyer_count, sums = train_df.agg(
        count("*"), expr(f"array({', '.join(cross_products)})")
    ).first()
    if not buyer_count:
        return SpendModel(0.0, {})
    moments = np.reshape(sums, (-1, len(terms)))
    penalty = np.diag([0, *(RIDGE_PENALTY / buyer_count * moments.diagonal()[1:])])
    # Floating-point sums vary in their last bits between runs; casting to float32 keeps the result reproducible.
    intercept, *weights = (
        np.linalg.lstsq(moments[:, :-1] + penalty, moments[:, -1])[0]
        .astype(np.float32)
        .tolist()
    )
    return SpendModel(intercept, dict(zip(_FEATURES, weights)))


def predict_spend(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Predict each buyer's ``backtest_spend`` as of the cutoff and ``predicted_spend`` as of the snapshot.

    ``split`` is ``new`` for buyers with no order before the cutoff, who have no backtest. The rest
    are randomly assigned to ``test`` or ``train``, and the model is fitted on ``train`` only.
    """
    flagged_df = examples.withColumn("is_new", expr("at_cutoff.orders_all = 0"))
    stratified_df = stratified_split(
        flagged_df, "is_new", "customer_id", test_fraction, seed
    )
    split_df = stratified_df.withColumn("split", expr("if(is_new, 'new', split)"))
    model = fit_spend_model(split_df.filter("split = 'train'"))
    prediction_cols = named_columns(
        backtest_spend=f"if(is_new, NULL, {model.estimate('at_cutoff')})",
        predicted_spend=model.estimate("at_snapshot"),
    )
    return split_df.select("customer_id", "split", "actual_spend", *prediction_cols)


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute test-set RMSE for the model and for a baseline that always predicts the training mean."""
    (train_mean,) = (
        predictions_df.filter("split = 'train'")
        .selectExpr("coalesce(avg(double(actual_spend)), 0)")
        .first()
    )
    prediction_exprs = {
        "model_rmse": "backtest_spend",
        "training_mean_rmse": f"{train_mean!r}D",
    }
    rmse_exprs = {
        name: f"sqrt(avg(pow({prediction} - actual_spend, 2)))"
        for name, prediction in prediction_exprs.items()
    }
    return predictions_df.filter("split = 'test'").agg(
        *named_columns(test_customers="count(*)", **rmse_exprs)
    )
