"""Campaign attribution: which campaign, if any, a sales line is credited to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.columns import money_or_zero, named_columns
from tillhouse.operators.joins import HotKeys, skew_aware_join
from tillhouse.operators.sets import first_per_key

TAG_EXPR = "lower(channel_campaigns) AS tag"


def resolve_attribution_periods(
    campaigns: DataFrame, columns: Sequence[str], precedence: str
) -> DataFrame:
    """Return the contiguous date ranges in which one campaign wins each tag, with that campaign's ``columns``.

    A campaign matches on its name or its channel's name, case-insensitively. Where campaigns overlap,
    the lowest ``precedence`` wins. The periods of a tag never overlap or cross a year boundary.
    """
    candidates_df = _explode_campaign_tag_days(campaigns).selectExpr(
        "tag", "day", f"{precedence} AS winner", *columns
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_expr = (
        "date_sub(day, row_number() OVER (PARTITION BY tag, winner ORDER BY day))"
    )
    return (
        first_per_key(candidates_df, ["tag", "day"], "winner")
        .selectExpr("*", "year(day) AS tag_year", f"{island_expr} AS run")
        .groupBy("tag", "winner", "tag_year", "run", *columns)
        .agg(*named_columns(won_from="min(day)", won_to="max(day)"))
        .drop("winner", "run")
    )


def attribute_campaigns(
    lines: DataFrame,
    campaigns: DataFrame,
    columns: Sequence[str],
    precedence: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the winning campaign's ``columns`` to each line, or nulls where no campaign matches.

    Campaign overlaps are resolved first. Each line then matches at most one period in an equi-join
    on tag and year, which avoids fan-out and re-aggregation. If given, ``hot_keys`` must cover
    ``TAG_EXPR``.
    """
    return skew_aware_join(
        lines.selectExpr("*", TAG_EXPR, "year(sale_date) AS tag_year"),
        resolve_attribution_periods(campaigns, columns, precedence),
        ["tag", "tag_year"],
        "left",
        condition="sale_date >= won_from AND sale_date <= won_to",
        left_keys=hot_keys,
    ).select(*lines.columns, *columns)


def find_attribution_conflicts(
    lines: DataFrame, campaigns: DataFrame, precedence: str
) -> DataFrame:
    """Return one row per campaign for each conflicting tag and day, with the lines and revenue lost to the winner."""
    candidates_df = _explode_campaign_tag_days(campaigns)
    join_keys = ["tag", "day"]
    conflict_aggs = named_columns(
        claimants="count(*)", winner_campaign_id=f"min_by(campaign_id, {precedence})"
    )
    tagged_df = lines.selectExpr(TAG_EXPR, "sale_date AS day", "item_total")
    daily_sales_df = tagged_df.groupBy(*join_keys).agg(
        *named_columns(lines="count(*)", revenue="sum(item_total)")
    )
    conflicts_df = (
        candidates_df.groupBy(*join_keys)
        .agg(*conflict_aggs)
        .filter("claimants > 1")
        .join(daily_sales_df, join_keys, "left")
    )
    lost_condition = "campaign_id <> winner_campaign_id"
    return candidates_df.join(conflicts_df, join_keys).selectExpr(
        "tag",
        "day AS full_date",
        "campaign_id",
        "campaign_name",
        "claimants",
        "winner_campaign_id",
        "coalesce(lines, 0) AS matching_lines",
        f"coalesce(if({lost_condition}, lines, 0), 0) AS lines_lost",
        f"{money_or_zero(f'if({lost_condition}, revenue, 0)')} AS revenue_lost",
    )


def _explode_campaign_tag_days(campaigns: DataFrame) -> DataFrame:
    """Explode each campaign into one row per matching ``tag`` and active ``day``."""
    tags_expr = "explode(array_distinct(array_compact(array(lower(campaign_name), lower(channel))))) AS tag"
    return campaigns.selectExpr("*", tags_expr).selectExpr(
        "*", "explode(sequence(start_date, end_date)) AS day"
    )
