"""UTC timestamps for loads and data quality checks."""

from datetime import UTC, datetime


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a timestamp (default: now) to naive UTC. Naive inputs are assumed to be in UTC already."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
