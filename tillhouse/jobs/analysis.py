"""Sales analysis, customer modelling and demand forecasting jobs that write their reports to the lake."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.clock import to_naive_utc
from tillhouse.customers import churn, segmentation, value
from tillhouse.customers import features as feature_reports
from tillhouse.customers.features import customer_features
from tillhouse.reports import forecast, inventory, products, sales, significance
from tillhouse.sources.feeds import Tables
from tillhouse.sources.lake import MART, REPORTS, Lake
from tillhouse.sources.scratch import materialize, released_afterwards
from tillhouse.warehouse.model import DimensionalModel

logger = logging.getLogger(__name__)


def analyze_sales(
    lake: Lake,
    model: DimensionalModel,
    channels: tuple[str, str] = significance.MAIN_CHANNELS,
) -> DataFrame:
    """Write the sales, product, inventory and significance reports, and return the six headline KPIs.

    All reports read the same model, so they reflect a consistent warehouse snapshot. ``channels``
    names the two channels whose order values are compared.
    """
    reports = lake.store(
        REPORTS,
        {
            "describe_sales": partial(sales.describe_sales, model),
            "inventory_turnover": partial(inventory.inventory_turnover, model),
            "product_summary": partial(products.product_summary, model),
            "anova_order_value": partial(significance.anova_order_value, model),
            "chi_square_discount": partial(significance.chi_square_discount, model),
            "welch_order_value": partial(
                significance.welch_order_value, model, channels
            ),
            "discount_correlation": partial(significance.discount_correlation, model),
            "sales_breakdown": partial(sales.sales_breakdown, model),
            "monthly_sales": partial(sales.monthly_sales, model),
            "discount_levels": partial(sales.discount_levels, model),
            "inventory_breakdown": partial(inventory.inventory_breakdown, model),
            "sales_kpis": partial(sales.sales_kpis, model),
        },
    )
    lake.store(
        REPORTS,
        {
            "top_products": partial(products.top_products, reports["product_summary"]),
            "product_quadrants": partial(
                products.product_quadrants, reports["product_summary"]
            ),
            "inventory_quadrants": partial(
                inventory.inventory_quadrants, reports["inventory_turnover"]
            ),
            "inventory_watchlists": partial(
                inventory.inventory_watchlists, reports["inventory_turnover"]
            ),
        },
    )
    return reports["sales_kpis"]


def describe_customers(lake: Lake, model: DimensionalModel) -> Tables:
    """Write the customer features with their distributions, correlations and revenue concentration."""
    features = customer_features(model)
    return lake.store(
        REPORTS,
        {
            "customer_features": features,
            "feature_distributions": partial(
                feature_reports.feature_distributions, features
            ),
            "feature_histograms": partial(feature_reports.feature_histograms, features),
            "order_frequency": partial(feature_reports.order_frequency, features),
            "spearman_matrix": partial(feature_reports.spearman_matrix, features),
            "pareto_curve": partial(feature_reports.pareto_curve, features),
            "pca_projection": partial(segmentation.pca_projection, features),
        },
    )


def segment_customers(
    lake: Lake, model: DimensionalModel, seed: int = segmentation.SEED
) -> Tables:
    """Cluster the buyers and write ``customer_segments``, model selection metrics and segment profiles."""
    points = segmentation.build_feature_points(customer_features(model))
    best_fit, candidates_by_k, finalists = segmentation.choose_clustering(points, seed)
    segments = segmentation.name_segments(best_fit.assign(points.rows))
    customers = segments.customers
    assignments = customers.select(
        "customer_id", "recency_days", "frequency", "monetary", "cluster", "segment"
    )
    if best_fit.k == 2:
        spend_test = partial(segmentation.mann_whitney_spend, customers)
    else:
        spend_test = partial(segmentation.kruskal_wallis_spend, customers, best_fit.k)
    return lake.store(
        REPORTS,
        {
            "customer_segments": assignments,
            "cluster_counts": segmentation.compare_candidates(points, candidates_by_k),
            "cluster_finalists": segmentation.compare_candidates(points, finalists),
            "cluster_centres": segmentation.cluster_centres(customers, best_fit),
            "segment_profile": partial(segmentation.segment_profile, segments),
            "segment_mix": partial(segmentation.segment_mix, segments),
            "segment_spend_test": spend_test,
            "spend_normality": partial(
                segmentation.spend_normality, customers, seed=seed
            ),
        },
    )


def score_churn(
    lake: Lake,
    model: DimensionalModel,
    churn_days: int = churn.CHURN_DAYS,
    folds: int | None = None,
    seed: int = churn.SEED,
) -> Tables:
    """Write ``churn_scores``, model metrics, coefficients and, if ``folds`` is set, cross-validation results.

    If a model cannot be fitted, ``churn_feasibility`` records the reason and the other tables are
    empty. The exception is single-class data, where every buyer is scored as that class.
    """
    feasibility, examples = churn.prepare(model, churn_days)
    stats = feasibility.first()
    scores = churn.score(examples, stats.can_model, seed=seed)
    if skip_reason := churn.get_infeasibility_reason(stats) or scores.shortcoming:
        logger.warning("No churn model was fitted: %s.", skip_reason)
    reports = {
        "churn_feasibility": feasibility.withColumn(
            "skipped_because", lit(skip_reason).cast("string")
        ),
        "churn_scores": scores.customers,
        "churn_metrics": partial(churn.metrics, scores),
        "churn_coefficients": partial(churn.coefficients, scores),
    }
    if folds:
        reports["churn_cross_validation"] = partial(
            churn.cross_validate, examples, stats.can_model, folds, seed
        )
    return lake.store(REPORTS, reports)


def predict_customer_value(
    lake: Lake,
    model: DimensionalModel,
    horizon: int = value.HORIZON_DAYS,
    seed: int = churn.SEED,
) -> Tables:
    """Store ``customer_value``, each buyer's expected spend over ``horizon`` days, and ``customer_value_errors``.

    Where the history is too short or too few buyers return, the first is empty and the second says why.
    """
    stats = churn.assess_feasibility(feature_reports.build_customer_base(model)).first()
    if skip_reason := (
        None if stats.churn_feasible else churn.get_infeasibility_reason(stats)
    ):
        logger.warning("No customer value model was fitted: %s.", skip_reason)
    examples = value.build_spend_examples(
        model, stats.snapshot_date or to_naive_utc().date(), horizon
    )
    predictions = value.predict_spend(
        examples.filter(lit(stats.churn_feasible)), seed=seed
    )
    errors = value.evaluate_predictions(predictions).withColumn(
        "skipped_because", lit(skip_reason).cast("string")
    )
    return lake.store(
        REPORTS, {"customer_value": predictions, "customer_value_errors": errors}
    )


def forecast_demand(
    lake: Lake, run_date: date | None = None, horizon: int = forecast.HORIZON_DAYS
) -> Tables:
    """From the stored demand mart, store the ``demand_forecast`` and the ``demand_forecast_errors`` of its backtest."""
    with released_afterwards():
        df = materialize(
            forecast.forecast_demand(
                lake.read(MART, "daily_demand"),
                run_date or to_naive_utc().date(),
                horizon,
            )
        )
        return lake.store(
            REPORTS,
            {
                "demand_forecast": df,
                "demand_forecast_errors": forecast.backtest_errors(df),
            },
        )
