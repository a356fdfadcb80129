"""Skew-resistant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinherit.parallel.scratch import materialize

BROADCAST_BYTES = 32 * 2**20

# A key with more than HOT_KEY_ROWS rows is hot. Only the top SALTED_KEYS hot keys are salted. Each
# remaining key holds at most 1 / SALTED_KEYS of all rows and is joined without salting.
HOT_KEY_ROWS = 200_000
SALTED_KEYS = 10_000

_FIELD_BYTES = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return the estimated size in bytes of each row of `df`. All columns must be scalars."""
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = (
        f"coalesce(octet_length({name}), 0)" for name in variable_width_columns
    )
    return F.expr(" + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *length_exprs]))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Only its total size is collected to the driver."""
    # This many rows exceed the threshold regardless of their contents, so the scan can stop early.
    row_limit = BROADCAST_BYTES // (_FIELD_BYTES * len(df.columns)) + 1
    sizes_df = df.select(estimate_row_bytes(df).alias("n_bytes")).limit(row_limit)
    return (
        sizes_df.agg(F.expr("coalesce(sum(n_bytes), 0)")).first()[0] <= BROADCAST_BYTES
    )


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` that has few rows per key and is cheap to read twice.

    To avoid shuffling `df`, the lookup table is broadcast if it fits, or else its matching rows are
    if they fit. Otherwise, each hot key is salted by a hash of the `spread_by` column into buckets
    of about `HOT_KEY_ROWS` rows. Pass `census` to count keys on a DataFrame that has the same keys
    as `df` but is cheaper to read. Streaming input cannot be counted, so it is left to Spark's
    adaptive skew join handling, as are null keys.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if df.isStreaming:
        return df.join(materialize(lookup_df), keys, how)
    n_buckets = F.ceil(F.count("*") / HOT_KEY_ROWS).alias("_pieces")
    counts_df = materialize(
        (df if census is None else census).groupBy(keys).agg(n_buckets)
    )
    matched_df = materialize(lookup_df.join(counts_df, keys, "left_semi"))
    if fits_broadcast(matched_df):
        return df.join(F.broadcast(matched_df), keys, how)
    hot_keys_df = F.broadcast(
        materialize(
            counts_df.where("_pieces > 1").sort(F.desc("_pieces")).limit(SALTED_KEYS)
        )
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        with_buckets_df = side_df.join(hot_keys_df, keys, "left").fillna(1, ["_pieces"])
        return with_buckets_df.withColumn("_salt", F.expr(salt_expr)).drop("_pieces")

    salted_df = add_salt(df, f"pmod(xxhash64({spread_by}), _pieces)")
    replicated_df = add_salt(matched_df, "explode(sequence(0L, _pieces - 1))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order`.

    Spark applies the rank limit before the shuffle, so a hot key shuffles one row per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
