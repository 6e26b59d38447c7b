"""The input spec: a model's input columns, and how each is validated, imputed and encoded.

The engineering job selects the columns listed in the spec; the guards and the feature preprocessing
are derived from it. Adding or removing a model input only requires changing the spec.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import StrEnum
from graphlib import TopologicalSorter
from typing import Any

UNKNOWN = "UNKN"
LANDING_TIME = "arrival_runway_actual_time_via_surveillance"
LABEL = f"seconds_to_{LANDING_TIME}"
BEST_TIME = "arrival_runway_best_time"
ESTIMATE = f"seconds_to_{BEST_TIME}"
METERED_RUNWAY = "arrival_runway_tbfm"
PREDICTED_RUNWAY = "predicted_arrival_runway"

TIME = "timestamp_ntz"
TEXT = "string"
NUMBER = "double"


class Encoding(StrEnum):
    """The source of the categories for a one-hot encoding."""

    LEARNED = "learned"
    KNOWN_RUNWAYS = "known_runways"
    AIRCRAFT_CLASS = "aircraft_class"


@dataclass(frozen=True)
class Input:
    """A raw input column.

    ``core``: required to make a prediction. ``limits``: the inclusive valid range, as ISO strings for
    timestamps. ``allowed``: the valid values. ``fill_from`` or ``fill_value``: the column or constant
    used to impute missing values. ``short_name``: used to name its feature and validation rules. An
    input with the ``KNOWN_RUNWAYS`` encoding must be a known runway.
    """

    name: str
    type: str
    core: bool = False
    limits: tuple[float, float] | tuple[str, str] | None = None
    allowed: tuple[str | float, ...] | None = None
    fill_from: str | None = None
    fill_value: str | float | None = None
    encoding: Encoding | None = None
    short_name: str = ""
    drop_before_model: bool = False

    def __post_init__(self) -> None:
        if self.type not in (TIME, TEXT, NUMBER):
            raise ValueError(f"input {self.name} has the unknown type {self.type}")
        object.__setattr__(self, "short_name", self.short_name or self.name)
        object.__setattr__(self, "limits", self.limits and tuple(self.limits))
        object.__setattr__(self, "allowed", self.allowed and tuple(self.allowed))
        object.__setattr__(self, "encoding", self.encoding and Encoding(self.encoding))

    @property
    def slot(self) -> str:
        return f"{self.short_name}_slot"


@dataclass(frozen=True)
class Duration:
    """A derived feature: the signed difference ``end - start`` between two timestamp inputs, in seconds."""

    name: str
    start: str
    end: str


@dataclass(frozen=True)
class InputSpec:
    """A model's inputs. ``train_only`` columns are kept in the training table but never passed to a model."""

    inputs: tuple[Input, ...]
    durations: tuple[Duration, ...] = ()
    train_only: tuple[str, ...] = ()
    label_limits: tuple[float, float] = (-60, 36_000)

    def __post_init__(self) -> None:
        referenced_columns = {item.fill_from for item in self.inputs if item.fill_from}
        referenced_columns.update(
            name
            for duration in self.durations
            for name in (duration.start, duration.end)
        )
        unknown_columns = sorted(referenced_columns - set(self.names))
        if unknown_columns:
            raise ValueError(
                f"the spec uses columns that are not among its inputs: {', '.join(unknown_columns)}"
            )

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> InputSpec:
        """Deserialize a spec from a settings file or saved model; the inverse of ``dataclasses.asdict``."""
        fields = {name: tuple(value) for name, value in data.items()}
        fields["inputs"] = tuple(Input(**item) for item in fields["inputs"])
        fields["durations"] = tuple(
            Duration(**item) for item in fields.get("durations", ())
        )
        return cls(**fields)

    @property
    def names(self) -> list[str]:
        return [item.name for item in self.inputs]

    @property
    def core_names(self) -> list[str]:
        return [item.name for item in self.inputs if item.core]

    @property
    def numeric_features(self) -> list[str]:
        numeric_columns = [
            item.name
            for item in self.inputs
            if item.type == NUMBER and not item.drop_before_model
        ]
        return [duration.name for duration in self.durations] + numeric_columns

    @property
    def features(self) -> list[str]:
        """All feature columns, in the order used for both training and scoring."""
        return self.numeric_features + [item.slot for item in self.encoded()]

    def encoded(self, *encodings: Encoding) -> list[Input]:
        """Return the inputs that use one of ``encodings``, or all encoded inputs by default."""
        return [
            item
            for encoding in encodings or Encoding
            for item in self.inputs
            if item.encoding == encoding
        ]

    def fill_order(self) -> list[Input]:
        """Return the inputs topologically sorted by ``fill_from``. Circular dependencies raise ``CycleError``."""
        inputs_by_name = {item.name: item for item in self.inputs}
        dependencies = {
            item.name: [item.fill_from] if item.fill_from else []
            for item in self.inputs
        }
        return [
            inputs_by_name[name]
            for name in TopologicalSorter(dependencies).static_order()
        ]

    def restricted_to(self, columns: Iterable[str]) -> InputSpec:
        """Return the subset of the spec that applies to a table with only the given columns."""
        available_columns = set(columns)
        inputs = tuple(
            (
                item
                if item.fill_from in available_columns
                else replace(item, fill_from=None)
            )
            for item in self.inputs
            if item.name in available_columns
        )
        durations = tuple(
            item
            for item in self.durations
            if {item.start, item.end} <= available_columns
        )
        return replace(self, inputs=inputs, durations=durations)


def _categorical_input(name: str, encoding: Encoding, short_name: str) -> Input:
    return Input(
        name, TEXT, fill_value=UNKNOWN, encoding=encoding, short_name=short_name
    )


def _track_input(
    short_name: str, data_type: str, limits: tuple[float, float] | None = None
) -> Input:
    name = f"last_tfm_position_{short_name}"
    return Input(
        name,
        data_type,
        core=True,
        limits=limits,
        short_name=short_name,
        drop_before_model=True,
    )


LANDING_SPEC = InputSpec(
    inputs=(
        Input("ts", TIME, core=True),
        Input(BEST_TIME, TIME, core=True),
        Input("departure_runway_actual_time", TIME, fill_from="time_first_tracked"),
        Input(
            "departure_stand_actual_time",
            TIME,
            fill_from="departure_runway_actual_time",
        ),
        Input(
            "departure_stand_initial_time",
            TIME,
            fill_from="departure_stand_actual_time",
        ),
        Input(
            "departure_runway_scheduled_time",
            TIME,
            fill_from="departure_runway_actual_time",
        ),
        Input("time_first_tracked", TIME, core=True),
        Input("arrival_runway_scheduled_time", TIME, fill_from=BEST_TIME),
        _categorical_input(
            "arrival_stream_class_tbfm", Encoding.LEARNED, "stream_class"
        ),
        _categorical_input("arrival_meter_fix_tbfm", Encoding.LEARNED, "meter_fix"),
        _categorical_input(METERED_RUNWAY, Encoding.KNOWN_RUNWAYS, "metered_runway"),
        _categorical_input(
            PREDICTED_RUNWAY, Encoding.KNOWN_RUNWAYS, "predicted_runway"
        ),
        _categorical_input("major_carrier", Encoding.LEARNED, "carrier"),
        _categorical_input("aircraft_type", Encoding.AIRCRAFT_CLASS, "aircraft_class"),
    ),
    durations=(
        Duration(ESTIMATE, "ts", BEST_TIME),
        Duration(
            "seconds_since_departure_runway_actual_time",
            "departure_runway_actual_time",
            "ts",
        ),
        Duration(
            "seconds_departure_stand_late",
            "departure_stand_initial_time",
            "departure_stand_actual_time",
        ),
        Duration(
            "seconds_departure_runway_late",
            "departure_runway_scheduled_time",
            "departure_runway_actual_time",
        ),
        Duration("seconds_since_time_first_tracked", "time_first_tracked", "ts"),
        Duration(
            "seconds_arrival_runway_late", "arrival_runway_scheduled_time", BEST_TIME
        ),
    ),
    train_only=(
        "arrival_runway_actual_via_surveillance",
        "position_timestamp_at_landing",
        "position_altitude_at_landing",
        "position_latitude_at_landing",
        "position_longitude_at_landing",
        "position_speed_at_landing",
        "position_heading_at_landing",
        "position_source_at_landing",
    ),
)

# The required fields of a track update, with their valid ranges in feet, degrees and knots.
TRACK_SPEC = InputSpec(
    inputs=(
        _track_input("timestamp", TIME),
        _track_input("altitude", NUMBER, (0, 60_000)),
        _track_input("heading", NUMBER, (0, 360)),
        _track_input("latitude", NUMBER, (0, 90)),
        _track_input("longitude", NUMBER, (-180, 180)),
        _track_input("speed", NUMBER, (0, 1_000)),
    )
)
