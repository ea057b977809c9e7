"""Daily demand forecasts per category, country and channel, modeled as level times weekday seasonality.

Most series are too sparse to estimate independently, so their level and seasonality are shrunk toward
global estimates. The weight of a series' own data grows with its order count.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.calendar import date_literal
from tillhouse.functions.columns import money_or_zero, named_columns, quoted
from tillhouse.operators.sets import union_all
from tillhouse.reports.marts import DEMAND_GRAIN

HORIZON_DAYS = 28

# Lookback windows: four weeks for the level, and up to a year of whole weeks for shares and seasonality.
LEVEL_DAYS = 28
SEASONALITY_WEEKS = 52

# Order counts at which a series' own level or seasonality has the same weight as the global prior.
LEVEL_PRIOR_WEIGHT = 100
SEASONALITY_PRIOR_WEIGHT = 2_000

_SERIES_KEY = DEMAND_GRAIN[1:]
_ESTIMATES = ("baseline", "forecast")
_MEASURES = {"quantity": "daily_quantity", "revenue": "daily_revenue"}


def forecast_demand(
    demand_df: DataFrame, run_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Run ``forecast_from_origin`` for a ``future`` phase from the run date and a ``backtest`` ending the day before.

    Backtest rows include actual units and revenue, which are 0 where nothing sold.
    """
    origins = {"backtest": run_date - timedelta(horizon), "future": run_date}
    forecasts_df = union_all(
        forecast_from_origin(demand_df, origins[phase], horizon).withColumn(
            "phase", lit(phase)
        )
        for phase in origins
    )
    join_key = named_columns(cell=f"struct({', '.join(DEMAND_GRAIN)})")
    actual_cols = named_columns(
        actual_quantity="if(phase = 'backtest', coalesce(daily_quantity, 0), NULL)",
        actual_revenue=f"if(phase = 'backtest', {money_or_zero('daily_revenue')}, NULL)",
    )
    estimate_cols = (
        f"{kind}_{measure}" for kind in _ESTIMATES for measure in _MEASURES
    )
    joined_df = forecasts_df.select("*", *join_key).join(
        demand_df.select(*join_key, *_MEASURES.values()), "cell", "left"
    )
    return joined_df.select(
        "phase", *_SERIES_KEY, "full_date", *actual_cols, *estimate_cols
    )


def forecast_from_origin(demand_df: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Forecast units and revenue per series for ``horizon`` days from ``origin``, using only earlier data.

    Each forecast includes a baseline: the simple mean over the last ``LEVEL_DAYS`` days.
    """
    history_df = demand_df.select(
        "*", *named_columns(age=f"datediff({date_literal(origin)}, full_date)")
    ).filter("age > 0")
    (num_weeks,) = history_df.selectExpr(
        f"least(max(age) DIV 7, {SEASONALITY_WEEKS})"
    ).first()
    sum_exprs = {}
    for name, column in {**_MEASURES, "orders": "daily_orders"}.items():
        sum_exprs[f"recent_{name}"] = (
            f"double(sum(if(age <= {LEVEL_DAYS}, {column}, 0)))"
        )
        sum_exprs[f"usual_{name}"] = (
            f"double(sum(if(age <= {7 * SEASONALITY_WEEKS}, {column}, 0)))"
        )
    for day in range(7):
        sum_exprs[f"orders_{day}"] = (
            f"double(sum(if(age <= {7 * num_weeks} AND weekday(full_date) = {day}, daily_orders, 0)))"
        )
    series_df = history_df.groupBy(*_SERIES_KEY).agg(*named_columns(**sum_exprs))
    global_totals = {
        name: total or 0.0
        for name, total in history_df.agg(*named_columns(**sum_exprs))
        .first()
        .asDict()
        .items()
    }

    def build_level_prior_sql(name: str) -> str:
        return f"(usual_{name} * {global_totals[f'recent_{name}'] / (global_totals[f'usual_{name}'] or 1)!r}D)"

    def build_weekday_share_sql(order_counts: list[str], prior: str) -> str:
        day_orders_sql = f"array({', '.join(order_counts)})[weekday(full_date)]"
        return f"(({day_orders_sql} + {SEASONALITY_PRIOR_WEIGHT} * {prior}) / ({' + '.join(order_counts)} + {SEASONALITY_PRIOR_WEIGHT}))"

    weekday_cols = [f"orders_{day}" for day in range(7)]
    seasonality_sql = build_weekday_share_sql(
        weekday_cols,
        build_weekday_share_sql(
            [f"{global_totals[name]!r}D" for name in weekday_cols], "(1 / 7)"
        ),
    )
    shrinkage_sql = f"({LEVEL_PRIOR_WEIGHT} / (greatest(recent_orders, {build_level_prior_sql('orders')}) + {LEVEL_PRIOR_WEIGHT}))"
    estimate_exprs = {}
    for name in _MEASURES:
        level_sql = f"((1 - {shrinkage_sql}) * recent_{name} + {shrinkage_sql} * {build_level_prior_sql(name)}) / {LEVEL_DAYS}"
        estimate_exprs[f"baseline_{name}"] = f"recent_{name} / {LEVEL_DAYS}"
        estimate_exprs[f"forecast_{name}"] = f"7 * {seasonality_sql} * {level_sql}"
    dates_sql = f"explode(sequence({date_literal(origin)}, {date_literal(origin + timedelta(horizon - 1))}))"
    return series_df.select("*", *named_columns(full_date=dates_sql)).select(
        *DEMAND_GRAIN, *named_columns(**estimate_exprs)
    )


def backtest_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute forecast and baseline RMSE for units and revenue over all backtest rows."""

    def build_rmse_sql(measure: str) -> str:
        rmse_exprs = (
            f"sqrt(avg(pow({kind}_{measure} - actual_{measure}, 2))) AS {kind}_rmse"
            for kind in _ESTIMATES
        )
        return f"struct({quoted(measure)} AS measure, {', '.join(rmse_exprs)})"

    summary_df = forecasts_df.filter("phase = 'backtest'").agg(
        *named_columns(errors=f"array({', '.join(map(build_rmse_sql, _MEASURES))})")
    )
    return summary_df.selectExpr("inline(errors)")
