"""Tests for retention and cleanup of materialized intermediate results."""

from pathlib import Path

import pytest

from tests.support import collect_sorted_rows
from tillhouse.sources.scratch import (
    materialize,
    materialize_steps,
    released_afterwards,
    scratch_path,
)


@pytest.fixture
def given(spark):
    return materialize(spark.range(3))


@pytest.fixture
def new_copies(spark, given):
    """Return a function that counts the scratch datasets created after the input and still on disk."""
    scratch_dir = Path(scratch_path(spark)).parent
    initial_paths = set(scratch_dir.iterdir())
    return lambda: len(set(scratch_dir.iterdir()) - initial_paths)


def doubled(rows):
    return materialize(rows).selectExpr("2 * id AS id")


def test_materialize_steps_keeps_only_input_and_latest_result(given, new_copies):
    scratch_counts = []

    def step(rows):
        scratch_counts.append(new_copies())
        return doubled(rows)

    result_df = materialize_steps(given, [step] * 3)
    assert (scratch_counts, new_copies()) == ([0, 1, 1], 1)
    assert (collect_sorted_rows(result_df), collect_sorted_rows(given)) == (
        [(0,), (8,), (16,)],
        [(0,), (1,), (2,)],
    )


def test_materialize_steps_cleans_up_on_failure(given, new_copies):
    with pytest.raises(Exception, match="power cut"):
        materialize_steps(
            given,
            [doubled, lambda rows: rows.filter("raise_error('power cut') IS NULL")],
        )
    assert new_copies() == 0 and given.count() == 3


def test_materialize_steps_result_is_released_on_context_exit(given, new_copies):
    with released_afterwards():
        assert (
            materialize_steps(given, [doubled]).count()
            == materialize_steps(given, []).count()
        )
    assert new_copies() == 0 and given.count() == 3
