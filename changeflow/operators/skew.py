"""Joins that stay balanced when one key holds a large part of the rows.

These helpers measure one side before they choose a plan, so calling one runs a small job unless it
is given that side's decoded bytes. The choice changes only how the rows move, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is split into parts of about this many rows, up to a limit.
ROWS_PER_SALT = 100_000
MAX_SALTS = 4096

# Only this many of the heaviest keys are split. Any other key has less than 1/4096 of the rows.
MAX_HOT_KEYS = 4096

# The most that these helpers ever broadcast.
BROADCAST_BYTES = 32 * 1024**2

# One task sorts about this much. It counts decoded rows, which can be many times the size of their
# files or shuffle blocks.
_SORT_BYTES = 64 * 1024**2

_BYTES_PER_FIELD = 16

# A key with `ROWS_PER_SALT` rows shows up about this often in the probe for hot keys.
_MIN_SAMPLE_HITS = 100


def decoded_size_expr(rows: DataFrame) -> Column:
    """The aggregate of about how much memory `rows` take, however well their files compress."""
    sizes = [F.count("*") * (_BYTES_PER_FIELD * len(rows.columns))]
    for name, data_type in rows.dtypes:
        if "string" in data_type or "binary" in data_type:
            sizes.append(F.sum(F.octet_length(F.col(name).cast("string"))))
        if data_type.startswith("array"):
            fields = data_type.count(",") + 1
            sizes.append(F.sum(F.array_size(name)) * (_BYTES_PER_FIELD * fields))
    return sum(map(F.zeroifnull, sizes))


def estimate_decoded_bytes(rows: DataFrame, known_bytes: int | None = None) -> int:
    """Measure the `decoded_size` of `rows`, unless an earlier pass found it to be `known_bytes`."""
    return (
        rows.agg(decoded_size_expr(rows)).first()[0]
        if known_bytes is None
        else known_bytes
    )


def estimate_sort_partitions(rows: DataFrame, known_bytes: int | None = None) -> int:
    """Measure how many tasks it takes to sort `rows` in parts of a bounded size."""
    return math.ceil(estimate_decoded_bytes(rows, known_bytes) / _SORT_BYTES)


def can_broadcast(rows: DataFrame, known_bytes: int | None = None) -> bool:
    """Measure whether every executor can be sent a copy of `rows`."""
    return estimate_decoded_bytes(rows, known_bytes) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, known_bytes: int | None = None) -> DataFrame:
    """Mark saved or cached rows for broadcast if they measure small; else a join shuffles them."""
    return F.broadcast(rows) if can_broadcast(rows, known_bytes) else rows


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a test for the keys that are too heavy for one task, or None if a probe finds none."""
    key = F.xxhash64(*keys)
    fraction = min(_MIN_SAMPLE_HITS / ROWS_PER_SALT, 1.0)
    heaviest = (
        rows.select(key.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(F.col("count") > ROWS_PER_SALT * fraction)
        .orderBy(F.desc("count"))
        .head(MAX_HOT_KEYS)
    )
    return key.isin([row.key for row in heaviest]) if heaviest else None


def find_hot_keys(summary: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """List the heaviest keys with the number of parts, `_salts`, that each is split into.

    `summary` has one row per key, with the key's number of rows in the column `size`.
    """
    salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast("int")
    heavy = summary.filter(F.col(size) > ROWS_PER_SALT).orderBy(F.desc(size), *keys)
    return heavy.limit(MAX_HOT_KEYS).select(*keys, salts.alias("_salts"))


def _with_salt(rows: DataFrame, hot: DataFrame, salt: Column) -> DataFrame:
    marked = rows.join(F.broadcast(hot), hot.columns[:-1], "left")
    return marked.withColumn("salt", salt).drop("_salts")


def salt_hot_keys(rows: DataFrame, hot: DataFrame, spread_by: str) -> DataFrame:
    """Add `salt`, which deals the rows of `hot_keys` into parts by the hash of `spread_by`.

    Rows with a null key match nothing, so they are dealt out as widely as possible.
    """
    unmatched = (F.when(F.col(key).isNull(), MAX_SALTS) for key in hot.columns[:-1])
    salts = F.coalesce("_salts", *unmatched, F.lit(1))
    return _with_salt(rows, hot, F.pmod(F.xxhash64(spread_by), salts).cast("int"))


def replicate_for_salts(summary: DataFrame, hot: DataFrame) -> DataFrame:
    """Repeat the one row of each of the `hot_keys` for every `salt` that its rows were dealt."""
    salts = F.coalesce("_salts", F.lit(1))
    return _with_salt(summary, hot, F.explode(F.sequence(F.lit(0), salts - 1)))


def skew_join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str,
    summary_bytes: int | None = None,
) -> DataFrame:
    """Left-join each row to its key's one row of `summary`, whose `size` counts the key's rows.

    A small summary is broadcast. Otherwise both sides are shuffled and the hot keys salted.
    `summary` is read more than once, so it should be saved or cached.
    """
    if can_broadcast(summary, summary_bytes):
        return rows.join(F.broadcast(summary), list(keys), "left")
    hot = find_hot_keys(summary, keys, size)
    salted = salt_hot_keys(rows, hot, spread_by)
    return salted.join(replicate_for_salts(summary, hot), [*keys, "salt"], "left").drop(
        "salt"
    )
