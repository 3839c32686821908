"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay in codegen."""

from tillroll.functions.columns import (
    INT32_MAX,
    INT32_MIN,
    average_one_decimal,
    floor_at_minimum,
    in_int32,
    null_safe_key,
    region_length,
    round_half_away,
    round_half_even,
    row_hash,
    saturating_int,
    store_int,
    unit_price,
    utc_date,
)

__all__ = [
    "INT32_MAX",
    "INT32_MIN",
    "average_one_decimal",
    "floor_at_minimum",
    "in_int32",
    "null_safe_key",
    "region_length",
    "round_half_away",
    "round_half_even",
    "row_hash",
    "saturating_int",
    "store_int",
    "unit_price",
    "utc_date",
]
