"""Join helpers that choose a strategy from measured table sizes.

By default, Spark broadcasts whichever side it estimates to be small. Its estimates come from compressed file sizes, so
they miss rows multiplied by generators and large arrays that compress to a few bytes of Parquet. Every join here
therefore sets its strategy explicitly: a broadcast join if a side is measured to be small, and otherwise a sort-merge
join, which can spill to disk.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortcast.functions.sql import quoted
from cohortcast.runtime import SMALL_TABLE_ROWS, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
FIELD_BYTES = 8
FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# A key is hot if it exceeds this fraction of an average task's rows. It is salted into buckets no larger than that.
HOT_TASK_SHARE = 0.5
MIN_HOT_ROWS = 16
# At this sample size, a key with a full task's rows is ten standard deviations above the threshold, so it is not missed.
SAMPLED_ROWS_PER_TASK = 400


def attach_columns(
    frame: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Join ``frame`` to a lookup table of any size with one row per join key, handling key skew in ``frame``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and null keys never match. ``other`` is
    broadcast if it is measured to be small; otherwise a salted join is used. ``frame`` is never broadcast.
    Measuring scans both sides before the join, so materialize any input that is expensive to compute.
    """
    if not fits_broadcast(other, max_broadcast_rows):
        return salted_join(frame, other, keys, how)
    return _select_left_columns_first(
        frame.join(F.broadcast(other), list(keys), how), frame
    )


def sort_merge_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Equi-join two potentially large DataFrames that have no hot keys. Neither side is ever broadcast."""
    return left_df.join(right_df.hint("merge"), on, how)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, and otherwise a merge hint. For joins without hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def fits_broadcast(
    df: DataFrame,
    max_rows: int = SMALL_TABLE_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Return whether the row count and estimated decoded size of ``df`` are within the broadcast limits."""
    n_rows = df.count()
    if n_rows > max_rows:
        return False
    variable_width_fields = [
        field
        for field in df.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    n_bytes = n_rows * (len(df.schema) - len(variable_width_fields)) * FIELD_BYTES
    if variable_width_fields and n_rows:
        size_exprs = (
            _estimate_decoded_bytes(F.col(quoted(field.name)), field.dataType)
            for field in variable_width_fields
        )
        n_bytes += df.agg(F.sum(sum(size_exprs))).first()[0]
    return n_bytes <= max_bytes


def _estimate_decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    payload_bytes = zero = F.lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_decoded_bytes(x, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            payload_bytes = _estimate_decoded_bytes(
                F.map_entries(value), ArrayType(entry_type)
            )
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_decoded_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
    return F.coalesce(payload_bytes, zero) + FIELD_BYTES


def salted_join(
    frame: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``attach_columns``, but salt hot keys and never broadcast.

    Each hot key in ``frame``, including null, is spread over a number of salts that scales with its row count, and the
    matching row of ``other`` is replicated for each salt. In total, hot keys need a few salts per shuffle partition.
    Salts do not depend on row order, so a retried task sends each row to the same partition.

    Collated strings can compare equal but hash differently, so such keys are not salted and rely on AQE skew handling.
    """
    key_types = _resolve_join_key_types(frame, other, keys)
    key_hash_sql = f"xxhash64({', '.join(f'CAST({quoted(key)} AS {key_type})' for key, key_type in key_types.items())})"
    is_collated = any("string collate " in key_type for key_type in key_types.values())
    hot_keys = (
        {} if is_collated else find_hot_keys(frame.selectExpr(f"{key_hash_sql} AS key"))
    )
    if not hot_keys:
        return _select_left_columns_first(
            sort_merge_join(frame, other, list(keys), how), frame
        )

    n_salts = _salt_count(key_hash_sql, hot_keys)
    salt_col = "_salt"
    while salt_col in {name.lower() for name in (*frame.columns, *other.columns)}:
        salt_col += "_"
    salt_hash = F.xxhash64(F.spark_partition_id(), *_pick_salt_column(frame, keys))
    salted_df = frame.withColumn(salt_col, F.pmod(salt_hash, n_salts).cast("int"))
    replicated_df = other.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _select_left_columns_first(
        sort_merge_join(salted_df, replicated_df, [*keys, salt_col], how).drop(
            salt_col
        ),
        frame,
    )


def _resolve_join_key_types(
    frame: DataFrame, other: DataFrame, keys: Sequence[str]
) -> dict[str, str]:
    """Return the type each join key is coerced to. Equal keys only hash identically on both sides in that type.

    This is the common type that a union widens both sides to, unless that is string. In that case the string side is
    cast to the other side's type, or to double if that type is decimal.
    """
    key_dfs = [df.select(*map(quoted, keys)) for df in (frame, other)]
    key_types = {}
    for i, (key, key_type) in enumerate(key_dfs[0].union(key_dfs[1]).dtypes):
        if key_type == "string" and (
            non_string_types := {key_df.dtypes[i][1] for key_df in key_dfs}
            - {key_type, "void"}
        ):
            (key_type,) = non_string_types
            key_type = "double" if key_type.startswith("decimal") else key_type
        key_types[key] = key_type
    return key_types


def find_hot_keys(keys_df: DataFrame) -> dict[int, int]:
    """Map each hot value of the ``key`` column to the number of salts it needs, which is a power of two.

    The hot-key threshold is derived from the shuffle partition count. That count also bounds the sample size, and
    limits the result to about two keys per partition.
    """
    rows_per_task = max(
        keys_df.count() / get_shuffle_partitions(keys_df.sparkSession), 1
    )
    fraction = min(SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
    threshold = max(HOT_TASK_SHARE * rows_per_task * fraction, MIN_HOT_ROWS)
    hot_counts_df = (
        keys_df.sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(F.col("count") > threshold)
    )
    return {
        key: 2 ** math.ceil(math.log2(n_rows / threshold))
        for key, n_rows in hot_counts_df.collect()
    }


def _salt_count(key_hash_sql: str, hot_keys: Mapping[int, int]) -> Column:
    """Return an expression for a key's salt count.

    Uses ``IN`` lists because Spark evaluates them with a hash lookup, whereas it scans a map literal linearly.
    """

    def build_in_predicate(hashes: Iterable[int]) -> str:
        return f"{key_hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in sorted(hashes))})"

    hashes_by_salt_count = defaultdict(list)
    for key_hash, n_salts in hot_keys.items():
        hashes_by_salt_count[n_salts].append(key_hash)
    when_clauses = " ".join(
        f"WHEN {build_in_predicate(hashes)} THEN {n_salts}"
        for n_salts, hashes in sorted(hashes_by_salt_count.items())
    )
    return F.expr(
        f"IF({build_in_predicate(hot_keys)}, CASE {when_clauses} ELSE 1 END, 1)"
    )


def _pick_salt_column(frame: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the first non-key column of an atomic type, if any, which is usually an ID. Hashing all columns would
    prevent column pruning.
    """
    atomic_types = (*FIXED_WIDTH_TYPES, StringType, BinaryType)
    candidate_cols = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, atomic_types) and field.name not in keys
    ]
    return [quoted(name) for name in candidate_cols[:1]]


def _select_left_columns_first(joined_df: DataFrame, frame: DataFrame) -> DataFrame:
    return joined_df.select(
        *map(quoted, dict.fromkeys([*frame.columns, *joined_df.columns]))
    )
