"""Count violations of many data quality rules at once and report the first few sample values.

A *finding* is a row with ``rule`` (an index into the caller's list), ``sample`` (the text to report, or
null), ``n`` (the number of rows it represents) and ``first_row`` (their minimum row id).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import named_columns
from tillhouse.operators.sets import id_bits, id_block, union_all
from tillhouse.sources.scratch import materialize

SAMPLE_SIZE = 5

# Candidate ids are broadcast as two bigints per ``id_block``. Above this many blocks, all rows are shuffled instead.
MAX_SUSPECT_BLOCKS = 2_500_000

_SAMPLE_BUCKETS = 1024


def count_rows_per_key(
    tables: Sequence[tuple[DataFrame, Sequence[str]]], repeated_only: bool = False
) -> DataFrame:
    """Count rows per key for each (table, key SQL) pair in one shuffle.

    The output columns are ``rule``, ``key_0``.., ``n`` and ``first_row``. With ``repeated_only``,
    unique keys are filtered out, most of them before the shuffle.
    """
    if repeated_only:
        tables = run_concurrently(
            [partial(_filter_duplicate_candidates, rows, key) for rows, key in tables]
        )
    keys = union_all(
        rows.selectExpr(
            f"{rule} AS rule",
            "row_id",
            *(f"{sql} AS key_{i}" for i, sql in enumerate(key)),
        )
        for rule, (rows, key) in enumerate(tables)
    )
    counts = keys.groupBy(*keys.drop("row_id").columns).agg(
        *named_columns(n="count(*)", first_row="min(row_id)")
    )
    return counts.filter("n > 1") if repeated_only else counts


def count_child_rows(
    relationships: Sequence[tuple[DataFrame, DataFrame, str]],
    unmatched_only: bool = False,
) -> DataFrame:
    """Count child rows per id for each (child, parent, id column), as findings with an ``is_matched`` flag.

    Null ids never match. Matching uses an aggregation rather than a join, so hot keys and duplicate
    parent rows add no cost. With ``unmatched_only``, which requires bigint ids, ids that have a
    parent are filtered out before the per-id shuffle.
    """
    if unmatched_only:
        relationships = run_concurrently(
            [
                partial(_filter_orphan_candidates, *relationship)
                for relationship in relationships
            ]
        )
    id_dfs = []
    for rule, (child, parent, column) in enumerate(relationships):
        id_dfs.append(child.selectExpr(f"{rule} AS rule", f"{column} AS id", "row_id"))
        id_dfs.append(parent.selectExpr(f"{rule} AS rule", f"{column} AS id"))
    aggs = named_columns(
        n="count(row_id)",
        first_row="min(row_id)",
        is_matched="bool_or(row_id IS NULL AND id IS NOT NULL)",
    )
    id_counts = union_all(id_dfs).groupBy("rule", "id").agg(*aggs).filter("n > 0")
    findings = id_counts.selectExpr(
        "rule", "string(id) AS sample", "n", "first_row", "is_matched"
    )
    return findings.filter("NOT is_matched") if unmatched_only else findings


def run_row_checks(
    rows: DataFrame, checks: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """Run all (rule, condition SQL, sample SQL) checks in one scan, returning a finding per row and matched condition."""
    stack_args = ", ".join(
        f"{rule}, {condition}, if({condition}, string({sample}), NULL)"
        for rule, condition, sample in checks
    )
    return (
        rows.selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (rule, fires, sample)",
            "1L AS n",
            "row_id AS first_row",
        )
        .filter("fires")
        .drop("fires")
    )


def first_samples_sql(sample: str, condition: str) -> str:
    """Build aggregate SQL that lists the samples with the lowest ``first_row``. ``condition`` must match only a few rows."""
    sorted_samples = f"sort_array(collect_list(struct(first_row, {sample})) FILTER (WHERE {condition}))"
    return f"array_join(slice({sorted_samples}, 1, {SAMPLE_SIZE}).{sample}, ', ')"


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return the ``issue_count`` and first distinct samples (``sample_values``) for each ``rule`` with findings.

    Samples are first limited to the top N per hash bucket, so even a rule that every row violates is
    distributed across the cluster and no task collects more than a few thousand samples.
    """
    partition_spec = (
        f"PARTITION BY rule, pmod(xxhash64(sample), {_SAMPLE_BUCKETS}), sample IS NULL"
    )
    is_top_sample = f"sample IS NOT NULL AND row_number() OVER ({partition_spec} ORDER BY first_row) <= {SAMPLE_SIZE}"
    return (
        findings.groupBy("rule", "sample")
        .agg(*named_columns(n="sum(n)", first_row="min(first_row)"))
        .select("*", *named_columns(shortlisted=is_top_sample))
        .groupBy("rule")
        .agg(
            *named_columns(
                issue_count="sum(n)",
                sample_values=first_samples_sql("sample", "shortlisted"),
            )
        )
    )


def _filter_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Drop rows whose numeric key is known to be unique, and return the remaining rows with the key."""
    if len(key) > 1:
        return rows, key
    numeric_key = (
        f"if(string({key[0]}) RLIKE '^[0-9]+$', try_cast({key[0]} AS BIGINT), NULL)"
    )
    bitmap_aggs = named_columns(
        n="count(*)", present=id_bits("id"), odd="bit_xor(shiftleft(1L, int(id & 63)))"
    )
    blocks = (
        rows.select(*named_columns(id=numeric_key))
        .groupBy(*named_columns(_block=id_block("id")))
        .agg(*bitmap_aggs)
    )
    # Ids with an even row count are duplicates. If one extra row each does not explain the block's count, others may be too.
    candidate_mask = (
        "if(n = bit_count(present) + bit_count(present ^ odd), present ^ odd, present)"
    )
    candidates = _filter_candidate_rows(
        rows,
        numeric_key,
        blocks.select("_block", *named_columns(_suspects=candidate_mask)),
    )
    return rows if candidates is None else candidates, key


def _filter_orphan_candidates(
    child: DataFrame, parent: DataFrame, column: str
) -> tuple[DataFrame, DataFrame, str]:
    """Drop the parent's ids from both sides, or return the inputs unchanged if there are too many orphans."""
    ids = union_all(
        [
            child.select(*named_columns(child_id=column)),
            parent.select(*named_columns(parent_id=column)),
        ]
    )
    bitmap_aggs = named_columns(wanted=id_bits("child_id"), known=id_bits("parent_id"))
    blocks = ids.groupBy(
        *named_columns(_block=id_block("coalesce(child_id, parent_id)"))
    ).agg(*bitmap_aggs)
    orphans = _filter_candidate_rows(
        child,
        column,
        blocks.select(
            "_block", *named_columns(_suspects="wanted & ~coalesce(known, 0)")
        ),
    )
    return (
        (child, parent, column)
        if orphans is None
        else (orphans, parent.limit(0), column)
    )


def _filter_candidate_rows(
    rows: DataFrame, number: str, blocks: DataFrame
) -> DataFrame | None:
    """Keep rows whose ``number`` is null or is set in the ``_suspects`` bitmap of its ``_block``.

    Return None if there are too many candidate blocks to broadcast.
    """
    blocks = materialize(blocks.filter("_suspects <> 0"), dense=True)
    if blocks.count() > MAX_SUSPECT_BLOCKS:
        return None
    keyed = rows.select("*", *named_columns(_id=number)).select(
        "*", *named_columns(_block=id_block("_id"))
    )
    joined = keyed.join(broadcast(blocks), "_block", "left")
    return joined.filter("_id IS NULL OR getbit(_suspects, int(_id & 63)) = 1").select(
        *rows.columns
    )
