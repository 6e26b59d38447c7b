"""Run configuration: per-airport settings and shared pipeline parameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import Row

from glidepath.operators.evaluation import ERROR_METRICS
from glidepath.spec import LANDING_SPEC, InputSpec

# Random forest hyperparameter grid searched by the modelling job (48 combinations).
FOREST_PARAM_GRID = {
    "trees": (300, 500),
    "max_features": ("sqrt", "all"),
    "min_leaf_rows": (1, 20),
    "min_split_rows": (2, 20),
    "max_depth": (8, 15, 30),
}


@dataclass(frozen=True)
class Airport:
    """Settings from one row of the ``airports`` table. Both ``start_time`` and ``end_time`` are inclusive."""

    airport_icao: str
    airport_iata: str
    tz_name: str
    start_time: datetime
    end_time: datetime
    batch_days: int
    overlap_days: int
    test_set_start_time: datetime | None
    known_runways: tuple[str, ...]
    arr_rwy_model_uri: str | None
    surface_surveillance_available: bool

    @classmethod
    def from_row(cls, row: Row) -> Airport:
        return cls(**{**row.asDict(), "known_runways": tuple(row.known_runways)})

    @property
    def window_name(self) -> str:
        return f"{self.start_time:%Y%m%dT%H%M%S}_{self.end_time:%Y%m%dT%H%M%S}"

    def batches(self) -> list[Airport]:
        """Return a copy of these settings for each batch, with that batch's time window.

        Each batch overlaps the next by ``overlap_days`` so that its last flights are fully covered.
        """
        overlap = timedelta(days=self.overlap_days)
        return [
            replace(self, start_time=start, end_time=end + overlap)
            for start, end in split_window(
                self.start_time, self.end_time, timedelta(days=self.batch_days)
            )
        ]


def split_window(
    start: datetime, end: datetime, length: timedelta
) -> list[tuple[datetime, datetime]]:
    """Split a time window into consecutive intervals. Only the last may be shorter than ``length``."""
    if length <= timedelta(0):
        raise ValueError(f"a window cannot be cut into pieces of {length}")
    interval_count = -((start - end) // length)
    return [
        (start + i * length, min(start + (i + 1) * length, end))
        for i in range(interval_count)
    ]


@dataclass(frozen=True)
class Parameters:
    """Configurable pipeline parameters. See the README for a description of each."""

    start_time: datetime | None = None
    end_time: datetime | None = None
    test_set_start_time: datetime | None = None

    lookback_hours: int = 12
    landing_band_seconds: float = 10

    max_landing_time_difference_seconds: float = 600
    max_position_time_difference_seconds: float = 600
    day_start_hour: int = 4
    test_share: float = 0.3
    seed: int = 1234
    step_seconds: float = 30
    sample_share: float = 0.02
    keep_unsampled: bool = True
    priority_once_tracked: tuple[str, ...] = (
        "arrival_runway_sta",
        "arrival_runway_eta",
        "tfms_eta",
    )
    priority_before_tracked: tuple[str, ...] = (
        "tfms_eta",
        "arrival_runway_sta",
        "arrival_runway_eta",
    )
    runway_source: str = "model"
    classifier_dir: str | None = None
    runway_match_seconds: float = 120
    spec: InputSpec = LANDING_SPEC

    models: Mapping[str, Mapping[str, Any]] = field(
        default_factory=lambda: {"passthrough": {}, "forest": FOREST_PARAM_GRID}
    )
    folds: int = 5
    search_metric: str = "mean_absolute_error"
    max_categories: int = 10_000
    profile_level: int = 2
    metrics: tuple[str, ...] | None = None
    within_seconds: tuple[int, ...] = (10, 30, 60)
    bin_seconds: int = 600
    example_count: int = 10

    def __post_init__(self) -> None:
        if self.search_metric not in ERROR_METRICS:
            raise ValueError(
                f"unknown metric: {self.search_metric}; choose from {', '.join(ERROR_METRICS)}"
            )

    @property
    def lookback(self) -> timedelta:
        return timedelta(hours=self.lookback_hours)

    def applied_to(self, airport: Airport) -> Airport:
        """Return the airport's settings with any time window and test cutoff overrides applied."""
        time_overrides = {
            name: getattr(self, name)
            for name in ("start_time", "end_time", "test_set_start_time")
        }
        return replace(
            airport, **{name: value for name, value in time_overrides.items() if value}
        )

    def with_overrides(self, overrides: Mapping[str, Any]) -> Parameters:
        """Return a copy with overrides from a settings file or the command line."""
        unknown_names = sorted(set(overrides) - {param.name for param in fields(self)})
        if unknown_names:
            raise ValueError(f"unknown parameter: {', '.join(unknown_names)}")
        values = {name: _coerce_parameter(value) for name, value in overrides.items()}
        if isinstance(values.get("spec"), dict):
            values["spec"] = InputSpec.from_dict(values["spec"])
        return replace(self, **values)


def _coerce_parameter(value: Any) -> Any:
    """Convert lists to tuples and dates to datetimes at midnight."""
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return value


DEFAULTS = Parameters()

# For quick runs: fit one forest (300 trees, depth 8) instead of the full grid search in ``DEFAULTS``.
SINGLE_FOREST_PARAMETERS = Parameters(models={"passthrough": {}, "forest": {}})
