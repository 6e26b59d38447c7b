"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import quoted
from glidepath.operators.columns import union_by_name
from glidepath.operators.skew import SkewProfile, hash_sql
from glidepath.session import shuffle_partitions

MAX_BROADCAST_BYTES = 4 << 20
STREAM_SALTS = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
    skew: SkewProfile | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` with few rows per key.

    A lookup derived from small tables is left for Spark to broadcast. Otherwise hot keys are salted
    by source partition ID and the ``spread_by`` column, and their lookup rows are replicated for each
    salt. Adaptive query execution (AQE) alone is not enough: it detects skew by bytes, and duplicate
    rows compress to almost nothing. Filter ``rows`` first, as salting blocks predicate pushdown.

    Hot keys are detected by sampling ``rows``, unless ``skew`` is provided. A stream cannot be
    sampled, so all its keys get ``STREAM_SALTS`` salts. Adding the key hash to the join keys gives
    the join a dedicated shuffle, which AQE can split further.

    If the session has fewer than ``min_tasks`` shuffle partitions, that shuffle uses ``min_tasks``
    partitions instead, and the salt count for hot keys is scaled up to match.
    """
    sides = _add_join_key_hash(rows, lookup, keys)
    if not _fits_auto_broadcast_threshold(lookup):
        parts = (
            str(STREAM_SALTS)
            if rows.isStreaming
            else (skew or SkewProfile(rows, keys)).parts_sql()
        )
        salt_multiplier = math.ceil(min_tasks / shuffle_partitions(rows.sparkSession))
        if salt_multiplier > 1:
            salted = _salt_join_keys(
                *sides,
                parts and f"if({parts} > 1, {parts} * {salt_multiplier}, 1)",
                spread_by,
            )
            sides = [side.repartition(min_tasks, "_hash", *keys) for side in salted]
        else:
            sides = _salt_join_keys(*sides, parts, spread_by)
    return sides[0].join(sides[1], ["_hash", *keys], how).drop("_hash")


def skew_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with hot keys on either side. Each salt bucket is joined to all of its key's buckets on the other side."""
    hashed_left, hashed_right = _add_join_key_hash(left, right, keys)
    if not (
        _fits_auto_broadcast_threshold(left) or _fits_auto_broadcast_threshold(right)
    ):
        hashed_left, hashed_right = _salt_join_keys(
            hashed_left, hashed_right, SkewProfile(left, keys).parts_sql()
        )
        hashed_right, hashed_left = _salt_join_keys(
            hashed_right, hashed_left, SkewProfile(right, keys).parts_sql()
        )
    return hashed_left.join(hashed_right, ["_hash", *keys]).drop("_hash")


def join_dimension(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a dimension table by broadcast, falling back to ``lookup_join`` if it is unexpectedly large."""
    if is_broadcastable(dimension):
        return rows.join(F.broadcast(dimension), list(keys), "left")
    return lookup_join(rows, dimension, keys, "left")


def left_join_with_suffixes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str]
) -> DataFrame:
    """A left join that tells apart the non-key columns which both sides have, and only those.

    Spark cannot divide a key that is hot on the right of an outer join, so the pairs come from an
    inner join and the unmatched rows are added.
    """
    shared_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    unmatched = lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return union_by_name(skew_inner_join(left, right, keys), unmatched)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is safe to broadcast, assuming it has no more rows than its sources."""
    return _estimate_source_bytes(df) <= MAX_BROADCAST_BYTES


def _fits_auto_broadcast_threshold(df: DataFrame) -> bool:
    return (
        _estimate_source_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _add_join_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    if any(
        left.schema[key].simpleString() != right.schema[key].simpleString()
        for key in keys
    ):
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    return [
        side.selectExpr("*", f"{hash_sql(keys)} AS _hash") for side in (left, right)
    ]


def _salt_join_keys(
    skewed: DataFrame,
    replicated: DataFrame,
    parts: str | None,
    spread_by: str | None = None,
) -> list[DataFrame]:
    """Salt ``_hash``. Each ``skewed`` row gets one of its key's ``parts`` salts; each ``replicated`` row gets all of them."""
    if parts is None:
        return [skewed, replicated]
    row_salt_sql = f"pmod(bigint(hash({quoted(spread_by or '_hash')})) + spark_partition_id(), {parts})"
    return [
        side.withColumn("_salt", F.expr(salt_sql))
        .withColumn("_hash", F.xxhash64("_hash", "_salt"))
        .drop("_salt")
        for side, salt_sql in (
            (skewed, row_salt_sql),
            (replicated, f"explode(sequence(0L, {parts} - 1))"),
        )
    ]


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the source relations in the query plan."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
