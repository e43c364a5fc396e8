"""Lookup joins for large tables with potentially skewed join keys."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from slopefit.sources.files import materialize

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 16
_ROWS_PER_SALT = 1000

# Maximum number of rows in a key filter bitmap, at 16 bytes per row.
_FILTER_WORDS = 1 << 19


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(F.array_size(field.name), F.lit(0)) * 9 + 24
    if isinstance(data_type, AtomicType):
        return F.lit(8)
    raise TypeError(
        f"can't measure column {field.name!r} of type {data_type.simpleString()}"
    )


def estimate_table_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes by scanning its rows."""
    n, *sizes = rows.agg(
        F.count("*"), *map(F.sum, map(_estimate_field_bytes, rows.schema))
    ).first()
    return n * _ROW_OVERHEAD_BYTES + sum(sizes) if n else 0


def _salts_per_key(facts: DataFrame, key: str) -> DataFrame:
    """Return the number of salt buckets (`_salts`) for each hot key.

    If the result is too large to broadcast (about a million keys), the row count threshold for a
    hot key is doubled until it fits.
    """
    max_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = F.col("_rows")
    threshold = _ROWS_PER_SALT
    key_counts = facts.groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys = materialize(key_counts.filter(row_count > threshold), "frequent-keys")
    while estimate_table_bytes(hot_keys) > MAX_BROADCAST_BYTES:
        threshold *= 2
        hot_keys = hot_keys.filter(row_count > threshold)
    num_salts = F.least(F.ceil(row_count / threshold), F.lit(max_salts))
    return hot_keys.select(key, num_salts.cast("int").alias("_salts"))


def _add_salts(
    facts: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each fact row and replicate each lookup row across its key's salts."""
    hot_keys = F.broadcast(_salts_per_key(facts, key))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by partition ID: unlike a row hash, it also spreads duplicate rows, and unlike a random
    # number, it is stable across task retries.
    partition_id = F.spark_partition_id()
    fact_salt = F.when(F.isnull(key), partition_id).otherwise(partition_id % num_salts)
    lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        facts.join(hot_keys, key, "left").withColumn("_salt", fact_salt).drop("_salts"),
        lookup.join(hot_keys, key, "left")
        .withColumn("_lookup_salt", lookup_salt)
        .drop("_salts"),
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    condition: Column | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join `lookup`, which has one or a few rows per key, on `key` and an extra `condition`.

    The lookup table is broadcast if its estimated size is within `max_broadcast_bytes`, which
    avoids shuffling `facts`. Otherwise the join is salted to spread hot keys across tasks.
    """
    columns = [*facts.columns, *(name for name in lookup.columns if name != key)]
    join_expr = F.col(key) == F.col("_lookup_key")
    if condition is not None:
        join_expr &= condition
    if estimate_table_bytes(lookup) <= max_broadcast_bytes:
        lookup = F.broadcast(lookup)
    else:
        facts, lookup = _add_salts(facts, lookup, key)
        join_expr &= F.col("_salt") == F.col("_lookup_salt")
    return facts.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_expr, "left"
    ).select(columns)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may be in `keys_df`, without shuffling `rows`.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). There are no false
    negatives, but the false positive rate grows as the bitmap fills up.
    """
    key_hash = F.xxhash64(F.col(key).cast("string"))
    word_index = F.pmod(F.shiftright(key_hash, 6), _FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bits_col = f"filter_{uuid4().hex}"
    bitmap = keys_df.groupBy(word_index.alias(f"{bits_col}_word")).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(f"{bits_col}_word")) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
