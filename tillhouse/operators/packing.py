"""Pack narrow attributes of a large dimension so they can be joined without shuffling the fact table.

Surrogate keys are consecutive, so each ``id_block`` is densely filled. A block needs one bigint per bit
of the encoded attribute: 100 million customers in 15 countries take about 60 MB.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import HotKeys, skew_aware_join, fits_broadcast
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sets import id_bits, id_block
from tillhouse.sources.scratch import materialize

# Dimensions that exceed this packed size or number of distinct strings fall back to a shuffle join.
MAX_PACKED_BYTES = 64 << 20
MAX_DICTIONARY_SIZE = 10_000

# Types that ``block_array_join`` encodes as ints, mapped to the scale factor that decodes them.
_UNITS = {"bigint": "1", "decimal(12,2)": "0.01"}


def packed_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join ``facts`` to ``dimension`` on a surrogate ``key``.

    A dimension that is too large to broadcast is bit-packed and then broadcast if its only attribute is another
    surrogate key or a low-cardinality string. Falls back to ``skew_aware_join`` for any other dimension, if the
    dimension has duplicate keys, or if broadcast joins are disabled in the session.
    """
    dtypes = dict(dimension.dtypes)
    is_narrow = (
        dtypes.pop(key) == dict(facts.dtypes)[key] == "bigint" and len(dtypes) == 1
    )
    if (
        is_narrow
        and not fits_broadcast(dimension)
        and fits_broadcast(dimension.limit(0))
    ):
        ((attribute, dtype),) = dtypes.items()
        join_fn = {"bigint": _join_packed_number, "string": _join_packed_text}.get(
            dtype
        )
        if (
            join_fn
            and (joined_df := join_fn(facts, dimension, key, attribute)) is not None
        ):
            return joined_df.select(key, *facts.drop(key).columns, attribute)
    return skew_aware_join(facts, dimension, key, "left", left_keys=hot_keys)


def block_array_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Inner join ``facts`` to a materialized dimension whose attributes are all keys or prices.

    A dimension that is too large to broadcast directly is broadcast as one int array per ``id_block`` and attribute.
    Falls back to ``skew_aware_join`` if it has duplicate keys, unsupported types or values that overflow an int,
    or if it is still too large after packing.
    """
    dtypes = dict(dimension.dtypes)
    is_narrow = (
        dtypes.pop(key) == dict(facts.dtypes)[key] == "bigint"
        and dtypes
        and set(dtypes.values()) <= set(_UNITS)
    )
    should_pack = (
        is_narrow
        and not fits_broadcast(dimension)
        and fits_broadcast(dimension.limit(0))
    )
    if (
        not should_pack
        or (arrays_df := _build_block_arrays(dimension, key, dtypes)) is None
    ):
        return skew_aware_join(facts, dimension, key, left_keys=hot_keys)
    # A key's 1-based array index is the number of set bits in its block's bitmap up to and including its own.
    index_sql = f"bit_count(shiftleft(_members, 63 - int({key} & 63)))"
    decode_exprs = {
        name: f"CAST(try_element_at(_all_{name}, {index_sql}) * {_UNITS[dtype]} AS {dtype})"
        for name, dtype in dtypes.items()
    }
    joined_df = facts.select("*", *named_columns(_block=id_block(key))).join(
        broadcast(arrays_df), "_block"
    )
    matched_df = joined_df.filter(f"getbit(_members, int({key} & 63)) = 1")
    return matched_df.select(
        key, *facts.drop(key).columns, *named_columns(**decode_exprs)
    )


def dictionary_encode(
    df: DataFrame, code_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Replace all string columns with one integer ``code_col`` and return the encoded rows and the dictionary.

    Returns ``(df, None)`` if there are no string columns or the dictionary is too large to broadcast.
    """
    if not (string_cols := [name for name, dtype in df.dtypes if dtype == "string"]):
        return df, None
    dictionary_df = add_row_numbers(df.select(*string_cols).distinct(), code_col)
    # Joining on a struct makes the comparison null-safe.
    join_key = struct(*string_cols).alias("_texts")
    if not fits_broadcast(lookup_df := dictionary_df.select(join_key, code_col)):
        return df, None
    return (
        materialize(
            df.select("*", join_key)
            .join(lookup_df, "_texts")
            .drop("_texts", *string_cols)
        ),
        dictionary_df,
    )


def _build_block_arrays(
    dimension: DataFrame, key: str, dtypes: dict[str, str]
) -> DataFrame | None:
    """Build a ``_members`` bitmap and key-ordered ``_all_<attribute>`` arrays for each ``_block``.

    Returns None if keys are duplicated, a value overflows an int or the size exceeds ``MAX_PACKED_BYTES``.
    """
    int_exprs = {
        name: f"try_cast({name} / {_UNITS[dtype]} AS INT)"
        for name, dtype in dtypes.items()
    }
    overflow_sql = " OR ".join(
        f"count({sql}) < count({name})" for name, sql in int_exprs.items()
    )
    by_block = dimension.filter(f"{key} IS NOT NULL").groupBy(
        *named_columns(_block=id_block(key))
    )
    size_sql = f"24 + {len(dtypes)} * (24 + 4 * count(*))"
    stats_df = by_block.agg(
        *named_columns(
            size=size_sql,
            is_unfit=f"count(*) > bit_count({id_bits(key)}) OR {overflow_sql}",
        )
    )
    if stats_df.selectExpr(
        f"bool_or(is_unfit) OR sum(size) > {MAX_PACKED_BYTES}"
    ).first()[0]:
        return None
    member_sql = f"struct({key}, {', '.join(f'{sql} AS {name}' for name, sql in int_exprs.items())})"
    blocks_df = by_block.agg(
        *named_columns(
            _members=id_bits(key), in_order=f"sort_array(collect_list({member_sql}))"
        )
    )
    return materialize(
        blocks_df.selectExpr(
            "_block",
            "_members",
            *(f"in_order.{name} AS _all_{name}" for name in int_exprs),
        )
    )


def _join_packed_text(
    facts: DataFrame, dimension: DataFrame, key: str, text: str
) -> DataFrame | None:
    if (
        dimension.selectExpr(f"approx_count_distinct({text})").first()[0]
        > MAX_DICTIONARY_SIZE
    ):
        return None
    dictionary_df = broadcast(
        add_row_numbers(dimension.select(text).dropna().distinct(), "_text_number")
    )
    encoded_df = _join_packed_number(
        facts, dimension.join(dictionary_df, text, "left"), key, "_text_number"
    )
    return (
        None
        if encoded_df is None
        else encoded_df.join(dictionary_df, "_text_number", "left")
    )


def _join_packed_number(
    facts: DataFrame, dimension: DataFrame, key: str, number: str
) -> DataFrame | None:
    """Left join the ``number`` column onto ``facts``, or return None if it cannot be bit-packed.

    Values must be positive because 0 is reserved for null.
    """
    block_sql = id_block(key)
    num_blocks, low, high = dimension.selectExpr(
        f"coalesce(max({block_sql}) - min({block_sql}) + 1, 0)",
        f"coalesce(min({number}), 1)",
        f"coalesce(max({number}), 1)",
    ).first()
    bits = range(high.bit_length())
    if low < 1 or 8 * num_blocks * (1 + len(bits)) > MAX_PACKED_BYTES:
        return None
    bitmap_exprs = {
        f"_bit_{bit}": f"coalesce({id_bits(key)} FILTER (WHERE getbit({number}, {bit}) = 1), 0)"
        for bit in bits
    }
    by_block = dimension.filter(f"{key} IS NOT NULL").groupBy(
        *named_columns(_block=block_sql)
    )
    packed_df = materialize(
        by_block.agg(
            *named_columns(
                **bitmap_exprs, _repeats=f"count(*) > bit_count({id_bits(key)})"
            )
        )
    )
    if not packed_df.filter("_repeats").isEmpty():
        return None
    unpack_sql = " + ".join(
        f"shiftleft(bigint(getbit(_bit_{bit}, int({key} & 63))), {bit})" for bit in bits
    )
    joined_df = facts.select("*", *named_columns(_block=block_sql)).join(
        broadcast(packed_df), "_block", "left"
    )
    return joined_df.select(
        *facts.columns, *named_columns(**{number: f"nullif({unpack_sql}, 0)"})
    )
