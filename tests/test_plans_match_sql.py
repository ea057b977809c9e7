"""Test that every plan with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from tests.awkward import make_dirty_shop
from tests.support import (
    PLANS,
    ShopBuilder,
    assert_same_rows,
    large_data_paths,
    build_reference_db,
)
from tillhouse.plans.statements import UNCOVERED_COLUMNS, get_statements

PLANS_WITH_SQL = [name for name in PLANS if name in get_statements()]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Yield the reference database and a future for each selected plan, run in a small thread pool."""
    if request.param == "sample":
        raw_dir = sample_dir
    else:
        raw_dir = (
            make_dirty_shop() if request.param == "awkward" else ShopBuilder()
        ).write(tmp_path_factory.mktemp("raw"))
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_plans = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]

    def run_plan(name):
        result_df = PLANS[name](spark, raw_dir)
        return result_df.columns, result_df.collect()

    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(large_data_paths(spark))
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield build_reference_db(raw_dir), {
            name: pool.submit(run_plan, name) for name in selected_plans
        }


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(outcomes, name):
    reference_db, futures = outcomes
    columns, rows = futures[name].result()
    covered_columns = [
        column for column in columns if column not in UNCOVERED_COLUMNS.get(name, ())
    ]
    expected = reference_db.sql(f"SELECT * FROM {name}")
    assert covered_columns == list(expected.columns)
    assert_same_rows(
        ([row[column] for column in covered_columns] for row in rows),
        expected.fetchall(),
    )

    for column in UNCOVERED_COLUMNS.get(name, ()):
        values = sorted(row[column] for row in rows)
        if name.startswith("fact_"):
            assert values == list(range(1, len(rows) + 1))
        elif column.endswith("_key"):
            assert len(set(values)) == len(rows) and all(value > 0 for value in values)
