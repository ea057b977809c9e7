"""Test that a packed dimension join matches a plain join without shuffling the fact table."""

import pytest

from tests.support import collect_sorted_rows, settings
from tillhouse.operators import packing

NUMBER = "nullif(abs(id) * 1000003, 0)"
TEXT_EXPR = "elt(int(pmod(id, 4)) + 1, 'Tops', '', NULL, 'Écru')"


@pytest.fixture
def shuffles_facts(spark, capsys):
    """Return a function that checks a packed join against a plain left join and reports whether it shuffled."""
    fact_df = spark.range(-200, 200).selectExpr("id", "nullif(id, 7) AS key")

    def check_join(dim_df, threshold="1"):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = packing.packed_join(fact_df, dim_df, "key")
            expected_df = fact_df.join(dim_df, "key", "left")
            joined_df.explain()
            assert joined_df.dtypes == expected_df.dtypes and collect_sorted_rows(
                joined_df
            ) == collect_sorted_rows(expected_df)
        return "Exchange hashpartitioning" in capsys.readouterr().out

    return check_join


@pytest.mark.parametrize(
    "value", [NUMBER, TEXT_EXPR, "9223372036854775807L", "string(NULL)"]
)
def test_positive_integers_and_low_cardinality_strings_join_without_shuffle(
    spark, shuffles_facts, value
):
    assert not shuffles_facts(
        spark.range(-70, 130).selectExpr("nullif(id, 9) AS key", f"{value} AS value")
    )


@pytest.mark.parametrize(
    ("key", "value"), [("id DIV 2", NUMBER), ("id", "id"), ("id * 1000000000", NUMBER)]
)
def test_duplicate_or_sparse_keys_and_non_positive_values_use_shuffle_join(
    spark, shuffles_facts, key, value
):
    assert shuffles_facts(
        spark.range(130).selectExpr(f"{key} AS key", f"{value} AS value")
    )


def test_packing_is_skipped_when_broadcast_is_disabled(spark, shuffles_facts):
    assert shuffles_facts(
        spark.range(130).selectExpr("id AS key", f"{NUMBER} AS value"), threshold="-1"
    )
