"""Definitions of the seven source feeds and their raw table schemas."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import to_naive_utc
from tillhouse.sources.sizing import tune_session_for_table

Tables = Mapping[str, DataFrame]

LINEAGE_COLUMNS = ("source_file", "loaded_at", "batch_id")


@dataclass(frozen=True)
class Feed:
    """A source file layout: its fields in file order, its natural key and its role in the model."""

    name: str
    fields: tuple[str, ...]
    key: tuple[str, ...]
    role: str

    @property
    def key_label(self) -> str:
        """The natural key formatted for reports."""
        return " + ".join(self.key)

    @property
    def text_schema(self) -> str:
        """The DDL schema of a source file, with every field typed as a string."""
        return ", ".join(f"{field} STRING" for field in self.fields)

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table: ``row_id`` for source order, the source fields and the lineage columns."""
        return f"row_id BIGINT, {self.text_schema}, source_file STRING, loaded_at TIMESTAMP_NTZ, batch_id STRING"


FEEDS = {
    feed.name: feed
    for feed in (
        Feed(
            "customers",
            fields=("customer_id", "country", "age_range", "signup_date"),
            key=("customer_id",),
            role="Dimension source",
        ),
        Feed(
            "products",
            fields=(
                "product_id",
                "product_name",
                "category",
                "brand",
                "color",
                "size",
                "catalog_price",
                "cost_price",
                "gender",
            ),
            key=("product_id",),
            role="Dimension source",
        ),
        Feed(
            "sales",
            fields=(
                "sale_id",
                "channel",
                "discounted",
                "total_amount",
                "sale_date",
                "customer_id",
                "country",
            ),
            key=("sale_id",),
            role="Fact source",
        ),
        Feed(
            "salesitems",
            fields=(
                "item_id",
                "sale_id",
                "product_id",
                "quantity",
                "original_price",
                "unit_price",
                "discount_applied",
                "discount_percent",
                "discounted",
                "item_total",
                "sale_date",
                "channel",
                "channel_campaigns",
            ),
            key=("item_id",),
            role="Fact source",
        ),
        Feed(
            "stock",
            fields=("country", "product_id", "stock_quantity"),
            key=("product_id", "country"),
            role="Inventory snapshot source",
        ),
        Feed(
            "campaigns",
            fields=(
                "campaign_id",
                "campaign_name",
                "start_date",
                "end_date",
                "channel",
                "discount_type",
                "discount_value",
            ),
            key=("campaign_id",),
            role="Campaign source",
        ),
        Feed(
            "channels",
            fields=("channel", "description"),
            key=("channel",),
            role="Lookup source",
        ),
    )
}

# The channels feed may repeat a channel to update its description, so it is excluded from key checks.
KEYED_FEEDS = tuple(feed for feed in FEEDS.values() if feed.name != "channels")

# Each entry is (child feed, parent feed, join key).
FOREIGN_KEYS = (
    ("sales", "customers", "customer_id"),
    ("salesitems", "sales", "sale_id"),
    ("salesitems", "products", "product_id"),
    ("stock", "products", "product_id"),
)


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads each table once, on first access, so a job reads only the feeds it needs."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def loaded_between(since: datetime | None, until: datetime | None) -> str:
    """Build a SQL predicate for ``since <= loaded_at < until``. Either bound may be ``None``."""
    bounds = ((">=", since), ("<", until))
    return (
        " AND ".join(
            f"loaded_at {op} TIMESTAMP_NTZ '{to_naive_utc(bound)}'"
            for op, bound in bounds
            if bound
        )
        or "true"
    )


def raw_path(raw_dir: str, feed: str) -> str:
    """Return a feed's path under ``raw_dir``, which may be a single Parquet file or a directory."""
    return f"{str(raw_dir).rstrip('/')}/raw_{feed}.parquet"


def read_raw(spark: SparkSession, raw_dir: str) -> Tables:
    """Lazily read the raw tables in ``raw_dir`` with their declared schemas, keyed by feed name."""

    def load_feed(feed: str) -> DataFrame:
        return tune_session_for_table(
            spark.read.schema(FEEDS[feed].raw_schema).parquet(raw_path(raw_dir, feed))
        )

    return LazyTables(FEEDS, load_feed)
