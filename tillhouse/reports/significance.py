"""Statistical significance tests for order value and discounting."""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns, percentage
from tillhouse.operators import hypothesis
from tillhouse.reports.measures import LINE_MARGIN
from tillhouse.reports.sales import order_values
from tillhouse.warehouse.model import DimensionalModel

MAIN_CHANNELS = ("Webshop", "Phone App")


def welch_order_value(
    model: DimensionalModel, channels: tuple[str, str] = MAIN_CHANNELS
) -> DataFrame:
    """Compare mean order value between two channels using Welch's t-test."""
    return hypothesis.welch_t_test(
        order_values(model, "channel_name"), "order_value", "channel_name", *channels
    )


def anova_order_value(model: DimensionalModel) -> DataFrame:
    """Compare mean order value across customer countries using one-way ANOVA."""
    anova_df = hypothesis.one_way_anova(
        order_values(model, "country"), "order_value", "country"
    )
    return anova_df.withColumnsRenamed({"groups": "countries", "values": "orders"})


def discount_correlation(model: DimensionalModel) -> DataFrame:
    """Test the Pearson correlation of line item discount with quantity and with profit margin."""
    sales_df = model.sales().select(
        "discount_percent", "quantity", *named_columns(profit_margin=LINE_MARGIN)
    )
    return hypothesis.pearson_tests(
        sales_df, "discount_percent", ["quantity", "profit_margin"]
    )


def chi_square_discount(model: DimensionalModel) -> DataFrame:
    """Compare the share of discounted line items across channels using a chi-square test."""
    contingency_df = hypothesis.chi_square_test(
        model.sales("channel_name"), "channel_name", "is_discounted", ["false", "true"]
    )
    return contingency_df.select(
        "channel_name",
        "is_discounted",
        "observed",
        *named_columns(channel_pct=percentage("observed", "row_total")),
        "expected",
        "chi_square",
        "dof",
        "p_value",
        "significant",
    )
