from functools import cache

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a cached loader that reads the rows of a named sample table, sorted by its first column."""

    @cache
    def load_rows(table_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    return load_rows
