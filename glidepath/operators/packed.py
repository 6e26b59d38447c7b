"""A forward as-of join that neither shuffles nor sorts its left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import quoted
from glidepath.operators.asof import asof_join
from glidepath.operators.columns import union_by_name
from glidepath.operators.joins import lookup_join
from glidepath.operators.per_key import first_per_key
from glidepath.sources.scratch import materialize

MAX_ROWS_PER_PACK = 256


class PackedAsof:
    """As-of join optimized for a right side with few rows per key and a much larger left side.

    ``packs`` has one row per key, with that key's right rows in a sorted array. Join it to the left
    side, ideally while that is still small, then call ``next_within`` to binary search each row's
    array. The right side is scanned twice, so it should be materialized.

    Rows are counted per key first. A key that still exceeds ``max_rows_per_pack`` after deduplicating
    ties is not packed. Its left rows fall back to ``asof_join``, which gives the same result.
    """

    def __init__(
        self,
        right: DataFrame,
        keys: Sequence[str],
        on: str,
        tie_break: str,
        max_rows_per_pack: int = MAX_ROWS_PER_PACK,
    ):
        self._keys = list(keys)
        self._on = on
        self._tie_break = tie_break
        self._added = [name for name in right.columns if name not in keys]
        packable = right.dropna(subset=[*keys, on])
        self._unpacked = None
        (max_key_rows,) = (
            packable.groupBy(*keys).count().selectExpr("zeroifnull(max(count))").first()
        )
        self._search_steps = min(max_key_rows, max_rows_per_pack).bit_length()
        if max_key_rows > max_rows_per_pack:
            packable = materialize(
                first_per_key(packable, [on, *keys], [tie_break]), "winners"
            )
            oversized_keys = _find_oversized_keys(packable, keys, max_rows_per_pack)
            if not oversized_keys.isEmpty():
                self._unpacked = lookup_join(
                    packable, oversized_keys, keys, "left_semi"
                )
                packable = lookup_join(packable, oversized_keys, keys, "left_anti")
        row_struct = F.struct(*dict.fromkeys([on, tie_break, *self._added]))
        packs = packable.groupBy(*keys).agg(
            F.sort_array(F.collect_list(row_struct)).alias("_pack")
        )
        # Search a plain numeric array so that only the matching struct has to be extracted.
        self.packs = packs.withColumn("_offered", F.col("_pack")[on])
        if self._unpacked is not None:
            self.packs = union_by_name(self.packs, oversized_keys)

    def next_within(self, df: DataFrame, on: str, tolerance: float) -> DataFrame:
        """Replace the ``packs`` columns of ``df`` with the first right row at or after ``on``.

        The match may exceed ``on`` by at most ``tolerance``. Ties resolve to the lowest tie-break value.
        """
        on_sql = quoted(on)
        packed = df if self._unpacked is None else df.filter("_oversized IS NULL")
        left_columns = [
            name
            for name in df.columns
            if name not in ("_pack", "_offered", "_oversized")
        ]
        # Binary search: count the array elements below the left row's value, one bit at a time.
        # Using bitwise OR instead of addition avoids two overflow checks per step.
        packed = packed.selectExpr("*", "0 AS _below")
        for bit in reversed(range(self._search_steps)):
            is_below = f"get(_offered, _below | {2**bit - 1}) < {on_sql}"
            packed = packed.withColumn(
                "_below", F.expr(f"_below | if({is_below}, {2**bit}, 0)")
            )
        matched = packed.selectExpr("*", "get(_pack, _below) AS _next").selectExpr(
            *map(quoted, left_columns),
            *(
                f"if(_next.{quoted(self._on)} <= {on_sql} + {tolerance}, _next.{name}, NULL) AS {name}"
                for name in map(quoted, self._added)
            ),
        )
        if self._unpacked is None:
            return matched
        fallback_matched = asof_join(
            materialize(df.filter("_oversized").select(*left_columns), "unpacked"),
            self._unpacked,
            self._keys,
            on,
            self._on,
            direction="forward",
            tolerance=tolerance,
            tie_break=self._tie_break,
            slice_width=tolerance or 1,
        )
        return union_by_name(matched, fallback_matched)


def _find_oversized_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"count(*) > {max_rows} AS _oversized"))
        .filter("_oversized")
    )
