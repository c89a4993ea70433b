"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension table may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (a bounded count)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its size is checked to be small; otherwise
    unchanged, so the planner falls back to a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# Rows of one key that one join task should handle before the key is split.
HOT_KEY_ROWS = 1_000_000
# Hot keys that may be listed and broadcast; with more, only the hottest are split.
MAX_HOT_KEYS = 100_000


def salted_lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``big`` to a lookup table ``small`` on ``on`` without letting one
    hot key land in one task.

    Keys with more than ``hot_rows`` rows in ``big`` are hot. Their rows in
    ``big`` are spread over ceil(rows / hot_rows) buckets by a hash of the
    row, and their rows in ``small`` are copied once per bucket, so each
    bucket is a separate join key. The hot list is one small aggregate row per
    hot key and is broadcast only after its size is checked; without hot keys
    this is the plain join. ``how`` is 'inner', 'left',
    'left_semi' or 'left_anti'.
    """
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows)
    hot = counts.select(*on, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_s"))
    n_hot = hot.limit(MAX_HOT_KEYS + 1).count()
    if n_hot == 0:
        return big.join(small, on, how)
    if n_hot > MAX_HOT_KEYS:
        # At most MAX_HOT_KEYS keys can have more than this share of all rows.
        share = -(-big.count() // MAX_HOT_KEYS)
        return salted_lookup_join(big, small, on, how, max(hot_rows + 1, share))
    hot_b = F.broadcast(hot)
    spread = F.xxhash64(*[F.col(c) for c in big.columns])
    big_t = big.join(hot_b, on, "left").withColumn(
        "_salt", F.when(F.col("_s").isNull(), F.lit(0)).otherwise(F.pmod(spread, F.col("_s"))).cast("int")
    ).drop("_s")
    small_t = small.join(hot_b, on, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_s").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_s") - 1))),
    ).drop("_s")
    return big_t.join(small_t, [*on, "_salt"], how).drop("_salt")
