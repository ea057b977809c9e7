"""SQL expressions for date keys and calendar attributes."""

from datetime import date


def date_literal(day: date | None) -> str:
    """Return a SQL date literal, or a null date if ``day`` is None."""
    return f"DATE '{day}'" if day else "date(NULL)"


def date_key(day: str) -> str:
    """Return SQL that converts a date to an integer ``yyyyMMdd`` key."""
    return f"({month_key(day)} * 100 + day({day}))"


def month_key(day: str) -> str:
    """Return SQL that converts a date to an integer ``yyyyMM`` key."""
    return f"(year({day}) * 100 + month({day}))"


def date_from_key(key: str) -> str:
    """Return SQL that converts a ``yyyyMMdd`` key to a date."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"


def month_label(day: str) -> str:
    """Return SQL that formats a date as ``yyyy-MM``."""
    return f"left(string({day}), 7)"


def calendar_attributes(day: str) -> dict[str, str]:
    """Return SQL for each date attribute, keyed by column name. Weeks follow ISO 8601; the rest use the calendar year."""
    return {
        "day_of_week": f"weekday({day}) + 1",
        "day_name": f"date_format({day}, 'EEEE')",
        "day_of_month": f"day({day})",
        "week_of_year": f"weekofyear({day})",
        "month_number": f"month({day})",
        "month_name": f"date_format({day}, 'MMMM')",
        "quarter_number": f"quarter({day})",
        "year_number": f"year({day})",
        "is_weekend": f"weekday({day}) >= 5",
    }
