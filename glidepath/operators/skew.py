"""Detection of hot keys that would skew a shuffle.

Detection uses a sample. It only affects the choice between plans that give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import quoted
from glidepath.session import shuffle_partitions

SAMPLE_SHARE = 0.001
MIN_HOT_ROWS = 10_000


def hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's ``hash_sql`` value to the estimated number of shuffle partitions it would fill.

    A key is hot if it would fill more than one partition. Hot keys cannot outnumber the partitions,
    so the limit on collected rows omits none of them.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    hashes = df.selectExpr(f"{hash_sql(keys)} AS hash")
    counts = hashes.sample(fraction=SAMPLE_SHARE, seed=0).rollup("hash").count()
    frequent_keys = counts.filter(f"count >= {MIN_HOT_ROWS * SAMPLE_SHARE}")
    top_counts = dict(frequent_keys.orderBy(F.desc("count")).take(num_partitions + 1))
    total = top_counts.pop(None, 0)
    return {
        key: splits
        for key, count in top_counts.items()
        if (splits := round(num_partitions * count / total)) > 1
    }


class SkewProfile:
    """A DataFrame's ``hot_keys``, computed lazily when a join first needs them and then cached.

    Build it from just the source's key column so that downstream joins need not sample their full plans.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = df, keys
        self._hot: dict[int, int] | None = None
        self._looking = Lock()

    def parts_sql(self) -> str | None:
        """Return SQL for the number of partitions to split a row's key across, or None if no key is hot."""
        with self._looking:
            if self._hot is None:
                self._hot = hot_keys(self._rows, self._keys)
        entries = ", ".join(f"{key}L, {count}" for key, count in self._hot.items())
        return (
            f"coalesce(map({entries})[{hash_sql(self._keys)}], 1)" if entries else None
        )
