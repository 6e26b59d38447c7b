"""Deterministic hash-based sampling and train/test splits.

Each random value is a hash of the seed, purpose and key columns. It does not depend on row order,
partitioning or other rows, so it is stable across task retries, overlapping batches and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.columns import ColumnOrName, as_column

TRAIN = "train"
TEST = "test"


def uniform_draw(seed: int, purpose: str, *identity: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) per ``identity`` key. Different purposes give independent values."""
    hash_value = F.xxhash64(F.lit(f"{purpose}|{seed}"), *identity)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def portable_draw(seed: int, purpose: str, *identity: ColumnOrName) -> Column:
    """Slower variant of ``uniform_draw`` that any system with MD5 can reproduce from the keys cast to strings."""
    key_strings = [as_column(key).cast("string") for key in identity]
    digest = F.md5(F.concat_ws("|", F.lit(f"{purpose}|{seed}"), *key_strings))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def cutoff_split(time: ColumnOrName, cutoff: ColumnOrName) -> Column:
    """Assign rows at or after the cutoff to test, and the rest to train, including when either time is null."""
    return F.when(as_column(time) >= as_column(cutoff), TEST).otherwise(TRAIN)


def random_split(seed: int, test_fraction: float, *group_keys: ColumnOrName) -> Column:
    """Assign about ``test_fraction`` of the groups (e.g. site and day) to test. A group never spans both splits."""
    return F.when(
        portable_draw(seed, "split", *group_keys) < test_fraction, TEST
    ).otherwise(TRAIN)
