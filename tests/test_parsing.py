"""Tests for parsing text fields. All values, including malformed ones, are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import settings
from tillhouse.functions import parsing

CASES = {
    parsing.text: {
        "NA": "NA",
        " a  b\t": "a  b",
        "\u00a0é\u3000": "é",
        "x\u2003": "x",
        "\u200bx": "\u200bx",
        "~x\x01": "~x\x01",
        " \n ": None,
        "": None,
        None: None,
    },
    parsing.upper: {" 2xl": "2XL", "één": "ÉÉN", "": None},
    parsing.title: {
        "\tt-shirts": "T-Shirts",
        "PORT D'AVREL": "Port D'Avrel",
        "île-marenne": "Île-Marenne",
        "tirquo 9th": "Tirquo 9Th",
        "a  b &c": "A  B &C",
        "北京abc": "北京Abc",
        "Belmora\n": "Belmora",
        "\u00a0": None,
        None: None,
    },
    parsing.integer: {
        "007": 7,
        " +7 ": 7,
        "7.0": 7,
        "7.": 7,
        "1e1": 10,
        "250e-1": 25,
        "-0": 0,
        "0e99999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.5": None,
        "7.0000000000000000000000000000000000000000001": None,
        "1e-30": None,
        "1e-99999999": None,
        "1e99999999": None,
        "7\x00": None,
        "7L": None,
        "1_000": None,
        "1٢": None,
        ".": None,
        "": None,
    },
    parsing.price: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
        ".5\u00a0": Decimal("0.50"),
        "1e2": Decimal("100.00"),
        "1e-99999999": Decimal(0),
        "0e50": Decimal(0),
        "9999999999.99": Decimal("9999999999.99"),
        "9999999999.995": None,
        "NaN": None,
        "Infinity": None,
        "1,5": None,
        "€5": None,
        "5d": None,
        "1٢": None,
    },
    parsing.percent: {
        "12.5%": Decimal("0.125"),
        "0.1": Decimal("0.001"),
        "%5 %": Decimal("0.05"),
        "0.005%": Decimal("0.0001"),
        "-20%": Decimal("-0.2"),
        "10000000": None,
        "%": None,
    },
    parsing.flag: {
        "1": True,
        " YES": True,
        "T": True,
        "0": False,
        "f ": False,
        "No": False,
        "y": None,
        "1.0": None,
    },
    parsing.date: {
        "2024-02-29": date(2024, 2, 29),
        " 2024-01-05T23:59:59": date(2024, 1, 5),
        "2024-01-05 14:07:31\u00a0": date(2024, 1, 5),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "1677-12-31": None,
        "2262-01-01": None,
        "2023-02-29": None,
        "2024-01-05 25:00:00": None,
        "2024-1-5": None,
        "2024": None,
        "01/10/2023": None,
    },
}


def read(spark, parser, fields):
    df = spark.createDataFrame([(field,) for field in fields], "field STRING")
    return dict(df.selectExpr("field", parser("field")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parsers_return_expected_values(spark, reader, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, reader, CASES[reader]) == CASES[reader]


def random_texts(alphabet, max_length):
    rng = random.Random(1)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(20_000)
    }


def test_numeric_parsers_match_decimal_arithmetic(spark):
    fields = random_texts("000011559..e+- \t", 7)

    def parse_decimal(field, limit):
        value = (
            Decimal(field)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", field.strip())
            else None
        )
        return value if value is not None and abs(value) < limit else None

    def keep_if_integer(value):
        return None if value is None or value != value.to_integral_value() else value

    def round_to_cents(value):
        return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert read(spark, parsing.integer, fields) == {
        field: keep_if_integer(parse_decimal(field, 2**63)) for field in fields
    }
    assert read(spark, parsing.price, fields) == {
        field: round_to_cents(parse_decimal(field, 10**10)) for field in fields
    }


def test_title_case_matches_python(spark):
    fields = random_texts("abAB éÉßñ'-9 \t&北", 8)
    assert read(spark, parsing.title, fields) == {
        field: field.strip().title() or None for field in fields
    }


def test_title_case_adds_no_space_when_uppercase_form_starts_with_apostrophe(spark):
    fields = ["\u0149a", "x-\u0149 \u0149", "x \u02bca"]
    assert read(spark, parsing.title, fields) == {
        field: field.title() for field in fields
    }


def test_long_fields_are_not_truncated(spark):
    long_text = "ab " * 20_000 + " " * 20_000 + "c"
    assert read(spark, parsing.title, [long_text]) == {long_text: long_text.title()}
    assert read(spark, parsing.integer, ["0" * 5_000 + "7"]) == {"0" * 5_000 + "7": 7}
