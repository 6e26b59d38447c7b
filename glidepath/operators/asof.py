"""As-of joins: match each left row to the nearest right row with the same key, by time or numeric value.

Both sides are unioned, sorted within (key, slice) and scanned once, which avoids a pairwise join and
distributes a hot key across as many tasks as it has slices. Left rows are *probes* and right rows are
*candidates*. A candidate is replicated to another slice only if it could be the match there.

All of these joins return every left row exactly once. Null keys and null or NaN axis values never
match. All matched values come from a single right row: its nulls are not filled from other rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null, as_column, quoted
from glidepath.operators.columns import union_by_name
from glidepath.operators.joins import lookup_join
from glidepath.operators.per_key import first_per_key
from glidepath.operators.skew import hash_sql, hot_keys
from glidepath.operators.slices import (
    HOT_SLICE_DIVISOR,
    DEFAULT_SLICE_WIDTH,
    AXIS_POSITION,
    SLICE,
    SlicedAxis,
)

Direction = Literal["backward", "forward", "nearest"]

_CANDIDATE = "_offer"
_MATCH = "_match"
_SCAN_DIRECTIONS = {
    "backward": ["backward"],
    "forward": ["forward"],
    "nearest": ["backward", "forward"],
}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    tie_break: str,
    direction: Direction = "backward",
    allow_exact: bool = True,
    tolerance: float | None = None,
    slice_width: float = DEFAULT_SLICE_WIDTH,
    spread_by: Sequence[str] | None = None,
    crowded: bool | None = None,
) -> DataFrame:
    """Add the non-key columns of the previous, next or nearest right row to each row of ``left``.

    Among right rows at the same position, the highest ``tie_break`` wins in a backward search and the
    lowest in a forward search. If both directions are equally near, the earlier row wins. ``tolerance``
    is the maximum distance, in seconds on a time axis. Left rows with no axis position are
    distributed across tasks by a hash of ``spread_by``, which defaults to all their columns.

    ``crowded`` indicates a skewed slice: each distinct position is then matched once and joined back.
    Pass it explicitly, if known, to skip the pass over the keys that detects skew.
    """
    if direction not in _SCAN_DIRECTIONS:
        raise ValueError(f"unknown direction: {direction}")
    if tolerance is not None and tolerance < 0:
        raise ValueError("the tolerance must not be negative")
    scans = _SCAN_DIRECTIONS[direction]
    axis = SlicedAxis.of(left, left_on, max(slice_width, tolerance or 0))
    probes = _prepare_probes(left, left_on, axis, spread_by)
    candidates = _prepare_candidates(left, right, keys, right_on, axis)
    combined = union_by_name(
        probes, candidates.withColumn(SLICE, axis.slice_of(as_column(AXIS_POSITION)))
    )

    if crowded is None:
        crowded = bool(hot_keys(combined, [*keys, SLICE]))
    if crowded:
        dedup_order = {"backward": F.desc(tie_break), "forward": tie_break}
        matches = asof_join(
            left.select(*keys, left_on).dropna().distinct(),
            union_by_name(
                *(
                    first_per_key(right, [*keys, right_on], [dedup_order[scan]])
                    for scan in scans
                )
            ),
            keys,
            left_on,
            right_on,
            tie_break=tie_break,
            direction=direction,
            allow_exact=allow_exact,
            tolerance=tolerance,
            slice_width=slice_width / HOT_SLICE_DIVISOR,
            crowded=False,
        )
        payload_cols = [name for name in right.columns if name not in keys]
        return lookup_join(left, matches, [*keys, left_on], "left").select(
            *left.columns, *payload_cols
        )

    tie_break_expr = F.expr(f"{_CANDIDATE}.{quoted(tie_break)}")
    if tolerance is None:
        combined = union_by_name(
            combined, _cross_slice_candidates(combined, keys, scans, tie_break_expr)
        )
    else:
        margins = {
            scan: tolerance if scan in scans else 0 for scan in ("forward", "backward")
        }
        combined = union_by_name(
            probes,
            axis.copy_to_slices(candidates, margins["forward"], margins["backward"]),
        )

    tie_order = {
        "backward": tie_break_expr.asc_nulls_first(),
        "forward": tie_break_expr.desc_nulls_first(),
    }
    scanned = combined.withColumns(
        {
            f"_{scan}": _last_candidate(keys, scan, allow_exact, [tie_order[scan]])
            for scan in scans
        }
    )

    match = f"_{direction}"
    if direction == "nearest":
        match = f"if(_backward IS NULL OR {_distance_sql('_forward')} < {_distance_sql('_backward')}, _forward, _backward)"
    is_valid = all_not_null(AXIS_POSITION)
    if tolerance is not None:
        position = as_column(AXIS_POSITION)
        max_distance = axis.length(tolerance)
        is_valid = F.expr(f"{_MATCH}.{AXIS_POSITION}").between(
            position - max_distance, position + max_distance
        )
    return _unpack_match(
        scanned.withColumn(_MATCH, F.expr(match)), is_valid, left, right, keys
    )


def nearest_in_band(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    band: float,
    prefer: Sequence[str],
    slice_width: float = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Join each left row to the nearest right row that is strictly less than ``band`` away.

    Ties in distance, in either direction, are broken by the ``prefer`` columns, ascending with nulls last.
    """
    axis = SlicedAxis.of(left, left_on, max(slice_width, band))
    deduplicated = first_per_key(right, [right_on, *keys], prefer)
    candidates = axis.copy_to_slices(
        _prepare_candidates(left, deduplicated, keys, right_on, axis), band, band
    )
    combined = union_by_name(_prepare_probes(left, left_on, axis), candidates)
    scanned = combined.withColumns(
        {
            f"_{scan}": _last_candidate(keys, scan)
            for scan in _SCAN_DIRECTIONS["nearest"]
        }
    )

    def sort_key_sql(side: str) -> str:
        fields = [f"{side}.{quoted(name)}" for name in prefer]
        return f"struct({', '.join([_distance_sql(side), *(f'{field} IS NULL, {field}' for field in fields)])})"

    forward_is_better = f"_forward IS NOT NULL AND {sort_key_sql('_forward')} < {sort_key_sql('_backward')}"
    match = F.expr(f"if(_backward IS NULL OR {forward_is_better}, _forward, _backward)")
    return _unpack_match(
        scanned.withColumn(_MATCH, match),
        F.expr(_distance_sql(_MATCH)) < axis.length(band),
        left,
        right,
        keys,
    )


def count_in_band(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    band_seconds: float,
    counts: Mapping[str, Column],
    slice_width: float = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """For each named condition, add the count of matching right rows at most ``band_seconds`` away.

    Each count is the difference of two running totals, so its cost is independent of the number of matches.
    """
    axis = SlicedAxis(is_time=True, width=max(slice_width, band_seconds))
    count_aggs = [
        F.count_if(condition).alias(name) for name, condition in counts.items()
    ]
    candidates = (
        right.dropna(subset=[*keys, right_on])
        .groupBy(*keys, axis.place(right_on).alias(AXIS_POSITION))
        .agg(*count_aggs)
    )
    combined = union_by_name(
        _prepare_probes(left, left_on, axis),
        axis.copy_to_slices(candidates, band_seconds, band_seconds),
    )
    window = Window.partitionBy(SLICE, *keys).orderBy(AXIS_POSITION)
    band = axis.length(band_seconds)

    def running_total(name: str, frame_end: int) -> Column:
        return F.zeroifnull(
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, frame_end))
        )

    counted = combined.withColumns(
        {
            name: running_total(name, band) - running_total(name, -band - 1)
            for name in counts
        }
    )
    return counted.filter("_is_probe").select(*left.columns, *counts)


def _prepare_probes(
    left: DataFrame, on: str, axis: SlicedAxis, spread_by: Sequence[str] | None = None
) -> DataFrame:
    fallback_slice = F.expr(hash_sql(spread_by or left.columns))
    positioned = left.withColumns(
        {AXIS_POSITION: axis.place(on), "_is_probe": F.lit(True)}
    )
    return positioned.withColumn(
        SLICE, F.coalesce(axis.slice_of(as_column(AXIS_POSITION)), fallback_slice)
    )


def _prepare_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str, axis: SlicedAxis
) -> DataFrame:
    payload_cols = [name for name in right.columns if name not in keys]
    conflicting_cols = sorted(set(payload_cols) & set(left.columns))
    if conflicting_cols:
        raise ValueError(
            f"both sides have the columns {', '.join(conflicting_cols)}; rename them on one side"
        )
    if SlicedAxis.of(right, on, axis.width) != axis:
        raise TypeError("a time cannot be matched with a number")
    positioned = right.dropna(subset=[*keys, on]).withColumn(
        AXIS_POSITION, axis.place(on)
    )
    return positioned.select(
        *keys, AXIS_POSITION, F.struct(AXIS_POSITION, *payload_cols).alias(_CANDIDATE)
    )


def _cross_slice_candidates(
    combined: DataFrame, keys: Sequence[str], scans: Sequence[str], tie_break: Column
) -> DataFrame:
    """Return the nearest candidate outside each non-empty slice, per scan direction, at any distance.

    The window sees one row per key and slice, so its size depends on the range covered, not the row count.
    """
    has_candidate = all_not_null(_CANDIDATE)
    boundary_candidates = {
        "backward": F.max_by(
            _CANDIDATE, F.when(has_candidate, F.struct(AXIS_POSITION, tie_break))
        ),
        "forward": F.min_by(
            _CANDIDATE,
            F.when(
                has_candidate, F.struct(AXIS_POSITION, tie_break.isNull(), tie_break)
            ),
        ),
    }
    slice_order = {"backward": F.asc(SLICE), "forward": F.desc(SLICE)}
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = [
        F.last(f"_{scan}", ignorenulls=True).over(
            preceding_window.orderBy(slice_order[scan])
        )
        for scan in scans
    ]
    return (
        combined.filter(all_not_null(*keys, AXIS_POSITION))
        .groupBy(*keys, SLICE)
        .agg(*(boundary_candidates[scan].alias(f"_{scan}") for scan in scans))
        .select(*keys, SLICE, F.array(*carried).alias("_carried"))
        .select(*keys, SLICE, F.explode("_carried").alias(_CANDIDATE))
        .filter(has_candidate)
        .withColumn(AXIS_POSITION, F.expr(f"{_CANDIDATE}.{AXIS_POSITION}"))
    )


def _last_candidate(
    keys: Sequence[str],
    scan: str,
    allow_exact: bool = True,
    tie_order: Sequence[Column] = (),
) -> Column:
    """Return the last candidate up to the current row in scan order. A forward scan sorts descending."""
    axis_order = F.asc(AXIS_POSITION) if scan == "backward" else F.desc(AXIS_POSITION)
    side_order = (
        F.asc_nulls_first("_is_probe") if allow_exact else F.asc_nulls_last("_is_probe")
    )
    window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(axis_order, side_order, *tie_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(_CANDIDATE, ignorenulls=True).over(window)


def _distance_sql(candidate_col: str) -> str:
    return f"abs({candidate_col}.{AXIS_POSITION} - {AXIS_POSITION})"


def _unpack_match(
    matched: DataFrame,
    is_valid: Column,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    payload_exprs = [
        f"{_MATCH}.{quoted(name)}" for name in right.columns if name not in keys
    ]
    return (
        matched.filter("_is_probe")
        .withColumn(_MATCH, F.when(is_valid, as_column(_MATCH)))
        .selectExpr(*map(quoted, left.columns), *payload_exprs)
    )
