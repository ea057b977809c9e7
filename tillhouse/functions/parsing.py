"""SQL expressions that parse a string field into a typed value.

Each function takes a SQL expression for the raw text and returns a SQL expression for the value.
Leading and trailing Unicode whitespace is ignored. Blank, malformed or overflowing values parse
to null and never raise, whether or not ANSI mode is on.

Almost every value in a feed is already in canonical form, so each expression tries a cheap fast
path first and falls back to the full regular expressions only for the remaining values.
"""

# The characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("1", "true", "t", "yes")
FALSE_VALUES = ("0", "false", "f", "no")

# Dates outside these years are placeholders or typos.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_MANTISSA = r"[+-]?(\d++\.?\d*+|\.\d++)"
NUMBER_PATTERN = rf"{_MANTISSA}([eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d++"

# Exclude long exponents: a cast would spend minutes expanding a value such as 1e-99999999.
_CASTABLE_PATTERN = rf"{_MANTISSA}([eE][+-]?0*\d{{1,4}})?"
_ZERO_PATTERN = r"[+-]?(0++\.?0*+|\.0++)([eE][+-]?\d++)?"
_ZERO_OR_UNDERFLOW_PATTERN = rf"{_ZERO_PATTERN}|{_MANTISSA}[eE]-0*+\d{{5,}}"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def trim_whitespace(field: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({field}, '{_WHITE_SPACE}')"


def matches(field: str, pattern: str) -> str:
    """Check whether the entire field matches a regular expression, ignoring surrounding whitespace."""
    return rf"{field} RLIKE r'^\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z'"


def text(field: str) -> str:
    """Trim the field, preserving its case."""
    return f"""CASE
        WHEN {_first_and_last_in_range(field, "!", "z")} THEN {field}
        WHEN {field} <> '' THEN nullif({trim_whitespace(field)}, '')
    END"""


def upper(field: str) -> str:
    """Trim the field and convert it to uppercase."""
    return f"upper({text(field)})"


def title(field: str) -> str:
    """Trim the field and title-case each run of letters, as in ``Tank-Tops``."""
    # initcap splits words only on spaces, so insert a space before each run and remove it afterwards.
    # The removal pattern allows for U+0149, whose uppercase form begins with an apostrophe.
    spaced = (
        f"regexp_replace({trim_whitespace(field)}, r'{_CASED_LETTER_PATTERN}+', ' $0')"
    )
    return rf"""CASE
        WHEN {field} RLIKE r'^[A-Z][a-z]*+([ -][A-Z][a-z]*+)?\z' THEN {field}
        WHEN NOT {matches(field, "")} THEN regexp_replace(initcap({spaced}), r' (?=[^ ]?{_CASED_LETTER_PATTERN})', '')
    END"""


def integer(field: str) -> str:
    """Parse a whole number as a bigint. ``007``, ``7.0`` and ``1e1`` are valid; ``7.5`` is not."""
    use_fast_path = (
        f"{_first_and_last_in_range(field, '0', '9')} AND NOT endswith({field}, '.0')"
    )
    rounded = f"try_cast({trim_whitespace(field)} AS DECIMAL(19, 0))"
    # A number is an integer if and only if rounding leaves its significant digits unchanged.
    is_integer = rf"btrim(regexp_replace({field}, r'[eE].*|\D', ''), '0') = btrim(string({rounded}), '-0')"
    return f"""coalesce(
        CASE WHEN {use_fast_path} THEN try_cast({field} AS BIGINT) END,
        CASE WHEN {matches(field, _ZERO_PATTERN)} THEN 0
             WHEN {matches(field, _CASTABLE_PATTERN)} AND {is_integer} THEN try_cast({rounded} AS BIGINT) END
    )"""


def decimal(field: str, precision: int, scale: int) -> str:
    """Parse a number as a decimal, rounding half away from zero."""
    target_type = f"DECIMAL({precision}, {scale})"
    is_ascii = f"octet_length({field}) = length({field})"
    no_long_exponent = f"(octet_length({field}) <= 7 OR NOT contains({field}, '-'))"
    use_fast_path = f"{_first_and_last_in_range(field, '0', '9')} AND {is_ascii} AND {no_long_exponent}"
    return f"""coalesce(
        CASE WHEN {use_fast_path} THEN try_cast({field} AS {target_type}) END,
        CASE WHEN {matches(field, _ZERO_OR_UNDERFLOW_PATTERN)} THEN CAST(0 AS {target_type})
             WHEN {matches(field, _CASTABLE_PATTERN)} THEN try_cast({trim_whitespace(field)} AS {target_type}) END
    )"""


def price(field: str) -> str:
    """Parse a unit price, rounded to the cent."""
    return decimal(field, 12, 2)


def amount(field: str) -> str:
    """Parse a line or order amount, rounded to the cent."""
    return decimal(field, 14, 2)


def remove_percent_signs(field: str) -> str:
    """Remove every ``%`` from the field."""
    return f"replace({field}, '%', '')"


def percent(field: str) -> str:
    """Parse a percentage as a fraction. The number is divided by 100 with or without a ``%`` sign."""
    return f"CAST({decimal(remove_percent_signs(field), 9, 2)} * 0.01 AS DECIMAL(9, 4))"


def flag(field: str) -> str:
    """Parse a boolean by matching ``TRUE_VALUES`` and ``FALSE_VALUES`` case-insensitively."""
    return f"""CASE
        WHEN {field} = '0' THEN false
        WHEN {field} = '1' OR {matches(field, "(?i)" + "|".join(TRUE_VALUES))} THEN true
        WHEN {matches(field, "(?i)" + "|".join(FALSE_VALUES))} THEN false
    END"""


def date(field: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date, discarding an optional time component."""

    def in_year_range(date_expr: str) -> str:
        return f"{date_expr} > '{FIRST_YEAR}' AND {date_expr} < '{LAST_YEAR + 1}'"

    return rf"""CASE
        WHEN {field} RLIKE r'^{_DATE_PATTERN}\z' AND {in_year_range(field)} THEN try_cast({field} AS DATE)
        WHEN {matches(field, f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?")} AND {in_year_range(trim_whitespace(field))}
            THEN try_cast({trim_whitespace(field)} AS DATE)
    END"""


def _first_and_last_in_range(field: str, low: str, high: str) -> str:
    """Check that the first and last characters are in an ASCII range, which rules out whitespace padding."""
    last_byte = f"substr(binary({field}), -1)"
    first_in_range = f"{field} >= '{low}' AND {field} < '{chr(ord(high) + 1)}'"
    return f"{first_in_range} AND {last_byte} >= X'{ord(low):02x}' AND {last_byte} <= X'{ord(high):02x}'"
