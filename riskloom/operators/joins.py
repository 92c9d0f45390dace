"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident
from riskloom.runtime.limits import MAX_BROADCAST_BYTES
from riskloom.runtime.scratch import materialize

# The most frequent keys in a sample are treated as hot keys, so no remaining key accounts for much
# more than 0.1% of the rows. Sampling affects only the join strategy for a row, never the result.
_MAX_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01

# Log2 of the maximum number of 64-bit words in a Bloom filter, sized for about ten million keys.
_FILTER_WORD_BITS = 21


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table that has at most one row per join key.

    The lookup table is broadcast if its estimated size is within the limit. Otherwise only its hot-key
    rows are broadcast, which avoids shuffling the skewed data, and the rest use a sort-merge join.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
    """
    lookup = materialize(lookup)
    if _estimate_size_in_bytes(lookup) <= MAX_BROADCAST_BYTES.of(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup), join_keys, how)

    sampled_key_counts = (
        df.select(*join_keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    hot_keys = F.broadcast(
        materialize(
            sampled_key_counts.orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
            .select(*join_keys)
        )
    )
    hot_lookup = F.broadcast(null_safe_join(lookup, hot_keys, join_keys, "semi"))
    hot_joined = null_safe_join(
        null_safe_join(df, hot_keys, join_keys, "semi"), hot_lookup, join_keys, how
    )
    cold_joined = null_safe_join(
        null_safe_join(df, hot_keys, join_keys, "anti"),
        lookup.hint("merge"),
        join_keys,
        how,
    )
    return hot_joined.unionByName(cold_joined)


def bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. The result may include false positives.

    Each key sets three bits in one of a fixed number of words, so the broadcast size is bounded
    regardless of key cardinality. The false positive rate increases with the number of keys.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({ident(key)}, {salt}) & 63))"
            for salt in range(3)
        )
    )
    filter_words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    candidates = df.join(
        F.broadcast(filter_words),
        (word_index == F.col("_word"))
        & (F.col("_bits").bitwiseAND(bitmask) == bitmask),
    )
    return candidates.drop("_word", "_bits")


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_key_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        f"{ident(key)} <=> {ident(alias)}" for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(condition), how
    ).drop(*right_key_aliases.values())


def join_monthly(
    df: DataFrame, monthly_df: DataFrame, month_column: str = "month_start"
) -> DataFrame:
    """Left join a monthly table. It has one row per ``month_start``, so it is small enough to broadcast."""
    value_columns = [name for name in monthly_df.columns if name != "month_start"]
    joined = df.join(
        F.broadcast(monthly_df.withColumnRenamed("month_start", month_column)),
        month_column,
        "left",
    )
    return joined.selectExpr(*map(ident, [*df.columns, *value_columns]))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Conservatively estimate in-memory size as the JSON size plus a fixed overhead per field."""
    row_size_sql = f"octet_length(to_json(struct(*))) + {8 * (len(df.columns) + 1)}"
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
