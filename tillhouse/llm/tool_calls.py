"""Convert a log of chat messages with tool calls into canonical JSON transcripts using only Spark SQL.

Each message has a ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls``, an array of
structs with an ``id``, a tool ``name`` and JSON ``arguments``. A message with role ``tool`` holds the
result of the call identified by its ``tool_call_id``. Within arguments, ``{"$ref": "<id>"}`` references the
result of another call in the same conversation. Rows are deduplicated on these columns, and all other
columns are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from tillhouse.functions.columns import named_columns
from tillhouse.llm.tool_schemas import REFERENCE_PATTERN, Schema, find_violations
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import add_running_totals
from tillhouse.operators.sets import union_all
from tillhouse.sources.scratch import materialize

_MESSAGE_KEY = ["conversation", "message"]

# Spark's parser ignores trailing content after a JSON value. To reject it, append a sentinel and check that it is parsed next.
_PARSED_CALL_SQL = """transform(
    array(try_parse_json(concat('[', coalesce(c.arguments, '{}'), ',"end of arguments"]'))),
    pair -> if(try_variant_get(pair, '$[1]', 'STRING') = 'end of arguments', variant_get(pair, '$[0]'), NULL))[0]"""

# Topological sort (Kahn's algorithm) of one message's calls: each pass appends those with no pending dependencies.
_EXECUTION_ORDER_SQL = """aggregate(
    calls,
    named_struct('placed', CAST(array() AS ARRAY<INT>), 'waiting', calls),
    (state, sweep) -> transform(
        array(state.waiting.id),
        open -> named_struct(
            'placed', concat(state.placed, filter(state.waiting, c -> arrays_overlap(c.needs, open) IS NOT TRUE).slot),
            'waiting', filter(state.waiting, c -> arrays_overlap(c.needs, open))))[0])"""


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one row per call, with its ``conv_id``, ``turn``, ``call_id`` and ``name``, joined to its result.

    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. ``step`` orders a message's calls
    after their dependencies, and otherwise in listed order. ``arguments`` is canonical JSON, and
    ``result`` is the text of the earliest result, wherever it was logged in the conversation.
    ``problems`` lists schema violations and any of ``unknown_tool``, ``arguments_not_json``,
    ``missing_id``, ``duplicate_id``, ``no_result``, ``several_results``, ``circular_reference`` and
    ``unresolved_reference`` (the referenced call is not in the same or an earlier message).
    """
    prepared = _prepare_messages(messages)
    calls, _ = _link_calls_to_results(prepared, tool_schemas)
    results = (
        _select_tool_results(prepared)
        .groupBy("link")
        .agg(*named_columns(result="min_by(text, message)"))
    )
    return skew_aware_join(
        calls,
        results.filter("link.id IS NOT NULL").hint("shuffle_hash"),
        "link",
        "left",
    ).selectExpr(
        "conversation.conv_id",
        "message.turn",
        "step",
        "link.id AS call_id",
        "name",
        "arguments",
        "result",
        "problems",
    )


def format_conversations(
    messages: DataFrame, tool_schemas: Mapping[str, Schema], part_messages: int = 1000
) -> DataFrame:
    """Serialise each conversation to ``json``, with its ``n_messages``, ``n_calls``, ``problems`` and ``is_valid``.

    The JSON is ``{"messages": [...]}`` with recursively sorted keys, no whitespace and no null
    fields. Messages are ordered by turn, except that tool results follow the calling message, in
    call order. Null turns sort first, and a content hash breaks ties within a turn. Invalid data is
    never dropped: non-JSON arguments are kept as a string, and a result with no matching call keeps
    its position and adds ``orphan_result`` to the problems reported by ``link_tool_calls``. A null
    role adds ``missing_role``.

    Conversations are split into chunks of ``part_messages`` messages, numbered from 0 in ``part``, so a long
    one is never collected into a single row. Messages with a null ``conv_id`` form one conversation.
    """
    prepared = _prepare_messages(messages)
    calls, first_calls = _link_calls_to_results(prepared, tool_schemas)
    serialized = _serialize_messages(prepared, calls, first_calls)

    message_counts = prepared.groupBy("conversation").count()
    long_conversations = materialize(
        message_counts.filter(f"count > {int(part_messages)}").select("conversation")
    )
    sort_keys = skew_aware_join(
        serialized.select("conversation", "place"),
        long_conversations,
        "conversation",
        "left_semi",
        left_keys=prepared,
    )
    numbered = add_running_totals(
        sort_keys.distinct().withColumn("n", lit(1)), ["place"], ["n"], ["conversation"]
    )
    part_cols = named_columns(part=f"(running_n - 1) DIV {int(part_messages)}")
    part_assignments = materialize(numbered.select("conversation", "place", *part_cols))

    # Duplicates of a message share a join key, so handle their skew like any other hot key.
    with_parts = skew_aware_join(
        serialized, part_assignments, ["place", "conversation"], "left"
    ).fillna({"part": 0})
    transcripts = with_parts.groupBy("conversation", "part").agg(
        *named_columns(
            lines="sort_array(collect_set(struct(place, json, n_calls, problems)))"
        )
    )
    return transcripts.select(
        "conversation.conv_id",
        "part",
        *named_columns(
            json="""concat('{"messages":[', array_join(lines.json, ','), ']}')""",
            n_messages="size(lines)",
            n_calls="aggregate(lines.n_calls, 0L, (total, n) -> total + n)",
            problems="sort_array(array_distinct(flatten(lines.problems)))",
            is_valid="size(flatten(lines.problems)) = 0",
        ),
    )


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Add missing optional columns and wrap the keys in structs so that joins are null-safe."""
    optional_types = {
        "tool_calls": "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>",
        "tool_call_id": "STRING",
    }
    null_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in optional_types.items()
        if name not in messages.columns
    }
    return messages.withColumns(null_cols).select(
        "role",
        "text",
        "tool_calls",
        "tool_call_id",
        *named_columns(
            conversation="struct(conv_id)",
            message="struct(turn, xxhash64(to_json(struct(role, text, tool_calls, tool_call_id))) AS content)",
            is_result="role <=> 'tool'",
            makes_calls="coalesce(size(tool_calls) > 0, false)",
        ),
    )


def _link_key_sql(call_id_col: str) -> str:
    return f"struct(conversation.conv_id, {call_id_col} AS id) AS link"


def _select_tool_results(prepared: DataFrame) -> DataFrame:
    return prepared.filter("is_result").selectExpr("*", _link_key_sql("tool_call_id"))


def _order_calls(prepared: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one row per call, with its execution step and the problems detectable from its message alone."""
    references_sql = f"regexp_extract_all(coalesce(to_json({_PARSED_CALL_SQL}), ''), r'{REFERENCE_PATTERN}')"
    dependencies_sql = f"from_json(concat('[', array_join({references_sql}, ','), ']'), 'ARRAY<STRING>')"
    calls_sql = f"transform(tool_calls, (c, slot) -> struct(slot, c.id, c.name, c.arguments, {dependencies_sql} AS needs))"
    ordered_calls_sql = (
        "transform(concat(plan.placed, plan.waiting.slot), slot -> calls[slot])"
    )
    calls = (
        prepared.filter("makes_calls")
        .select(*_MESSAGE_KEY, "tool_calls")
        .distinct()
        .select(*_MESSAGE_KEY, *named_columns(calls=calls_sql))
        .withColumn("plan", expr(_EXECUTION_ORDER_SQL))
        .selectExpr(
            *_MESSAGE_KEY,
            "size(plan.placed) AS runnable",
            f"posexplode({ordered_calls_sql}) AS (step, c)",
        )
        .withColumn("value", expr(_PARSED_CALL_SQL))
    )
    violations = when(isnull("value"), array(lit("arguments_not_json")))
    for name, schema in tool_schemas.items():
        violations = violations.when(
            col("c.name") == name, find_violations(col("value"), schema)
        )
    violations = violations.otherwise(array(lit("unknown_tool")))
    return calls.select(
        *_MESSAGE_KEY,
        "step",
        expr(_link_key_sql("c.id")),
        "c.name",
        "c.needs",
        *named_columns(
            arguments="to_json(coalesce(value, CAST(c.arguments AS VARIANT)))"
        ),
        concat(
            violations,
            _build_flag_array(
                missing_id="c.id IS NULL", circular_reference="step >= runnable"
            ),
        ).alias("problems"),
    )


def _link_calls_to_results(
    prepared: DataFrame, tool_schemas: Mapping[str, Schema]
) -> tuple[DataFrame, DataFrame]:
    """Return the calls with all their validation problems, and the first occurrence of each call id."""
    calls = materialize(_order_calls(prepared, tool_schemas))
    calls_by_id = calls.filter("link.id IS NOT NULL").groupBy("link")
    result_summary = (
        _select_tool_results(prepared)
        .groupBy("link")
        .agg(*named_columns(differ="min(message) <> max(message)"))
    )
    first_calls = materialize(
        calls_by_id.agg(
            *named_columns(first="min(struct(message, step))", uses="count(*)")
        ).join(result_summary.hint("shuffle_hash"), "link", "left")
    )

    references = calls.selectExpr(
        *_MESSAGE_KEY, "step", "explode(needs) AS needed"
    ).selectExpr("*", _link_key_sql("needed"))
    unresolved_refs = skew_aware_join(references, first_calls, "link", "left").filter(
        "(first.message <= message) IS NOT TRUE"
    )
    unresolved_calls = unresolved_refs.selectExpr(
        *_MESSAGE_KEY, "step", "true AS dangles"
    )
    flags = _build_flag_array(
        duplicate_id="uses > 1",
        no_result="differ IS NULL",
        several_results="differ",
        unresolved_reference="dangles",
    )
    joined = skew_aware_join(calls, first_calls, "link", "left").join(
        unresolved_calls.distinct(), [*_MESSAGE_KEY, "step"], "left"
    )
    validated = joined.withColumn("problems", sort_array(concat("problems", flags)))
    return validated.select(*calls.drop("needs").columns), first_calls.select(
        "link", "first"
    )


def _serialize_messages(
    prepared: DataFrame, calls: DataFrame, first_calls: DataFrame
) -> DataFrame:
    """Serialise each message to ``json``, with ``place`` as its sort key. Only calls and results go through joins."""
    calls_by_message = calls.groupBy(*_MESSAGE_KEY).agg(
        *named_columns(
            calls="sort_array(collect_list(struct(step, link.id, name, arguments, problems)))"
        )
    )
    linked_messages = union_all(
        [
            prepared.filter("NOT is_result"),
            skew_aware_join(
                _select_tool_results(prepared), first_calls, "link", "left"
            ).drop("link"),
        ]
    )
    call_messages = skew_aware_join(
        linked_messages.filter("makes_calls"),
        calls_by_message,
        ["message", "conversation"],
        left_keys=prepared,
    )
    arguments_sql = (
        "coalesce(try_parse_json(c.arguments), CAST(c.arguments AS VARIANT))"
    )
    tool_calls_sql = (
        f"transform(calls, c -> struct({arguments_sql} AS arguments, c.id, c.name))"
    )
    message_problems = _build_flag_array(
        orphan_result="is_result AND first IS NULL", missing_role="role IS NULL"
    )
    return union_all([call_messages, linked_messages.filter("NOT makes_calls")]).select(
        "conversation",
        *named_columns(
            place="struct(coalesce(first.message, message) AS anchor, coalesce(first.step, -1) AS step, message)",
            json=f"to_json(struct(text AS content, role, tool_call_id, {tool_calls_sql} AS tool_calls), "
            "map('ignoreNullFields', 'true'))",
            n_calls="coalesce(array_size(calls), 0)",
        ),
        concat(
            expr("coalesce(flatten(calls.problems), array())"), message_problems
        ).alias("problems"),
    )


def _build_flag_array(**conditions: str) -> Column:
    """Build an array of the flag names whose SQL condition is true."""
    return array_compact(
        array(*(when(expr(sql), name) for name, sql in conditions.items()))
    )
