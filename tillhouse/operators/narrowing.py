"""Bit-pack columns to reduce shuffle size.

Each numeric, date or boolean field takes eight bytes in a shuffled row. Most have a small value
range, so several can be packed losslessly into one bigint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

from tillhouse.functions.columns import named_columns

_WORD_BITS = 63

# SQL templates per type: (encode as bigint, decode from bigint).
_CONVERSIONS = {
    "bigint": ("{}", "{}"),
    "boolean": ("bigint({})", "boolean({})"),
    "date": ("bigint(unix_date({}))", "date_from_unix_date(int({}))"),
}


def apply_with_packed_columns(
    df: DataFrame, source_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df`` with the columns it shares with ``source_df`` bit-packed into bigints.

    The transform must only pass those columns through. They are unpacked afterwards and come last in the result.
    Value ranges are computed over all of ``source_df``, which must be materialized. Columns with an unsupported
    type or too wide a range are left unpacked.
    """
    conversions = {
        field.name: _get_conversion(field.dataType)
        for field in source_df.schema
        if field.name in df.columns
    }
    encode_exprs = {
        name: conversion[0].format(name)
        for name, conversion in conversions.items()
        if conversion
    }
    if not encode_exprs:
        return transform(df)
    ranges = source_df.selectExpr(
        *(
            f"array(nvl(min({sql}), 0), nvl(max({sql}), 0))"
            for sql in encode_exprs.values()
        )
    ).first()
    words = {}
    unpack_exprs = {}
    bit_offset = _WORD_BITS
    for (name, encode_sql), (low, high) in zip(encode_exprs.items(), ranges):
        # Offset values so that the minimum maps to 1, reserving 0 for null.
        if (bit_width := (high - low + 1).bit_length()) > _WORD_BITS:
            continue
        if bit_offset + bit_width > _WORD_BITS:
            word_col, bit_offset = f"_word_{len(words)}", 0
        words.setdefault(word_col, []).append(
            f"shiftleft(coalesce({encode_sql} - ({low}L) + 1, 0), {bit_offset})"
        )
        extract_sql = f"shiftright({word_col}, {bit_offset}) & {(1 << bit_width) - 1}L"
        unpack_exprs[name] = conversions[name][1].format(
            f"nullif({extract_sql}, 0) - 1 + ({low}L)"
        )
        bit_offset += bit_width
    packed_df = df.select(
        "*",
        *named_columns(
            **{word_col: " | ".join(parts) for word_col, parts in words.items()}
        ),
    ).drop(*unpack_exprs)
    return transform(packed_df).select("*", *named_columns(**unpack_exprs)).drop(*words)


def _get_conversion(dtype: DataType) -> tuple[str, str] | None:
    if isinstance(dtype, DecimalType) and dtype.precision <= 16:
        return (
            f"bigint({{}} * {10**dtype.scale})",
            f"CAST(({{}}) * 1E-{dtype.scale}BD AS {dtype.simpleString()})",
        )
    return _CONVERSIONS.get(dtype.simpleString())
