"""Reference SQL statements for verifying plan results with DuckDB.

``sql/<module>/<name>.sql`` defines the named plan's expected result from the raw tables and other statements.
The SQL favors clear correctness over performance, and shares no code with the plans.
"""

import re
from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter
from pathlib import Path

# Columns omitted from the reference SQL because a plan may assign them any valid value.
UNCOVERED_COLUMNS = {
    "fact_order": ("order_key",),
    "fact_sales": ("sales_key",),
    "fact_inventory": ("inventory_key",),
    "fact_customer_activity": ("customer_activity_key",),
    "sales_wide": ("sales_key",),
    "inventory_wide": ("inventory_key",),
    "customer_history": ("customer_key",),
    "product_history": ("product_key",),
    "dq_audit": ("checked_at",),
}


def get_statements() -> dict[str, str]:
    """Return all SQL statements keyed by name, in dependency order."""
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("sql/*/*.sql"))
    }
    order = TopologicalSorter(
        {name: _find_dependencies(sql, statements) for name, sql in statements.items()}
    ).static_order()
    return {name: statements[name] for name in order}


def build_standalone_statements(
    names: Iterable[str], extra_statements: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build a self-contained query for each named plan whose statement covers all its columns."""
    statements = get_statements() | dict(extra_statements or {})

    def get_transitive_deps(name: str) -> set[str]:
        return {
            dep
            for source in _find_dependencies(statements[name], statements)
            for dep in (source, *get_transitive_deps(source))
        }

    def build_query(name: str) -> str:
        required = {name, *get_transitive_deps(name)}
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql.strip()}\n)"
            for cte_name, sql in statements.items()
            if cte_name in required
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_query(name)
        for name in names
        if name in statements and name not in UNCOVERED_COLUMNS
    }


def _find_dependencies(sql: str, statements: Mapping[str, str]) -> list[str]:
    return sorted(
        {
            name
            for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
            if name in statements
        }
    )
