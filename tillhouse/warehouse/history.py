"""SCD Type 2 dimensions: a member gets a new version whenever a tracked attribute changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import skew_aware_join, fits_broadcast
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sets import LOAD_ORDER, latest_per_key
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import TableLayout
from tillhouse.warehouse.dimensions import OPEN_END, OPEN_START, PRODUCT_ATTRIBUTES


@dataclass(frozen=True)
class HistorySpec:
    """An SCD Type 2 dimension definition. Attributes not in ``tracked`` show their latest value on every version (Type 1)."""

    table: str
    feed: str
    id_column: str
    key_column: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def published(self) -> tuple[str, ...]:
        """The columns exposed to readers."""
        validity_columns = ("effective_from", "effective_to", "is_current")
        return (
            self.key_column,
            self.id_column,
            "version",
            *self.attributes,
            *validity_columns,
        )

    @property
    def layout(self) -> TableLayout:
        """The storage layout: one row per member and load date, exposing only rows that start a version."""
        key = (self.id_column, "opened_on")
        hidden_columns = ("opened_on", "last_seen")
        return TableLayout(
            sorted_by=self.id_column,
            key=key,
            shown_if="version IS NOT NULL",
            hidden=hidden_columns,
        )


CUSTOMER_HISTORY = HistorySpec(
    table="dim_customer_history",
    feed="customers",
    id_column="customer_id",
    key_column="customer_key",
    attributes=("country", "age_range", "signup_date"),
    tracked=("country", "age_range"),
)
PRODUCT_HISTORY = HistorySpec(
    table="dim_product_history",
    feed="products",
    id_column="product_id",
    key_column="product_key",
    attributes=PRODUCT_ATTRIBUTES,
    tracked=("catalog_price", "cost_price", "category"),
)


def get_daily_snapshots(history: HistorySpec, staged_df: DataFrame) -> DataFrame:
    """Return the latest valid row per member and load date. One row per day keeps window partitions small."""
    snapshot_columns = named_columns(
        opened_on="date(loaded_at)",
        last_seen=LOAD_ORDER,
        **{history.key_column: "bigint(NULL)"},
    )
    snapshots_df = filter_valid_rows(staged_df).select(
        history.id_column, *history.attributes, *snapshot_columns
    )
    return latest_per_key(snapshots_df, [history.id_column, "opened_on"], "last_seen")


def restate_history(
    history: HistorySpec, snapshots_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Merge ``get_daily_snapshots`` output with all stored snapshots of the same members and recompute versions.

    A snapshot with no tracked change has a null version. It is still retained, since a late-arriving row
    may turn it into a change. Versions keep their stored snapshot's surrogate key; new ones have none yet.
    """
    id_column = history.id_column
    key_column = history.key_column
    window_spec = f"PARTITION BY {id_column} ORDER BY opened_on"
    if existing_df is not None:
        latest_exprs = {
            name: f"max_by({name}, last_seen)" for name in history.attributes
        }
        grouped = snapshots_df.unionByName(existing_df).groupBy(id_column, "opened_on")
        snapshots_df = grouped.agg(
            *named_columns(
                **latest_exprs,
                last_seen="max(last_seen)",
                **{key_column: f"max({key_column})"},
            )
        )

    tracked_struct = f"struct({', '.join(history.tracked)})"
    type1_columns = [name for name in history.attributes if name not in history.tracked]
    flagged_df = snapshots_df.select(
        *snapshots_df.drop(*type1_columns).columns,
        *named_columns(
            **{
                name: f"max_by({name}, opened_on) OVER (PARTITION BY {id_column})"
                for name in type1_columns
            }
        ),
        *named_columns(
            is_change=f"NOT ({tracked_struct} <=> lag({tracked_struct}) OVER ({window_spec}))"
        ),
    )
    versioned_df = flagged_df.select(
        "*",
        *named_columns(
            version=f"if(is_change, int(count_if(is_change) OVER ({window_spec})), NULL)",
            next_opening=f"lead(if(is_change, opened_on, NULL)) IGNORE NULLS OVER ({window_spec})",
        ),
    )
    validity_columns = named_columns(
        effective_from=f"if(version = 1, {OPEN_START}, opened_on)",
        effective_to=f"coalesce(date_sub(next_opening, 1), {OPEN_END})",
        is_current="next_opening IS NULL",
    )
    history_df = versioned_df.select("*", *validity_columns).withColumn(
        key_column, expr(f"if(is_change, {key_column}, NULL)")
    )
    return history_df.select(*history.published, *history.layout.hidden)


def build_versions(history: HistorySpec, staged_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from the valid staged rows, without surrogate keys."""
    return restate_history(history, get_daily_snapshots(history, staged_df)).filter(
        history.layout.shown_if
    )


def assign_surrogate_keys(
    history: HistorySpec, merged_df: DataFrame, key_offset: int
) -> DataFrame:
    """Assign sequential surrogate keys, starting after ``key_offset``, to versions that have none."""
    key_column = history.key_column
    needs_key = f"version IS NOT NULL AND {key_column} IS NULL"
    numbered_df = add_row_numbers(
        merged_df, "_number", [expr(needs_key).desc(), history.id_column, "opened_on"]
    )
    return numbered_df.withColumn(
        key_column, expr(f"if({needs_key}, _number + {key_offset}, {key_column})")
    ).drop("_number")


def join_as_of(
    df: DataFrame,
    history: HistorySpec,
    versions_df: DataFrame,
    date_expr: str,
    columns: Sequence[str],
    skewed: bool = True,
) -> DataFrame:
    """Add ``columns`` from the version effective on each row's ``date_expr``. Disable ``skewed`` only if there are no hot keys."""
    lookup_df = versions_df.select(
        history.id_column, "effective_from", "effective_to", *columns
    )
    if skewed and not fits_broadcast(lookup_df):
        # Materialize first so that hot key detection does not recompute the input.
        joined_df = skew_aware_join(materialize(df), lookup_df, history.id_column)
    else:
        joined_df = df.join(lookup_df, history.id_column)
    return joined_df.filter(
        f"{date_expr} >= effective_from AND {date_expr} <= effective_to"
    ).select(*df.columns, *columns)
