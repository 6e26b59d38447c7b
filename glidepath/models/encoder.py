"""Fitted per-airport feature encoders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glidepath.functions.categories import lookup_constant
from glidepath.functions.columns import quoted
from glidepath.functions.times import MICROS_PER_SECOND
from glidepath.models.corrections import NO_SLOT, as_matrix
from glidepath.operators.per_key import top_per_key
from glidepath.plans.features import add_durations, fill_missing
from glidepath.plans.scope import AIRPORT
from glidepath.settings import Airport
from glidepath.sources.tables import collect_bounded
from glidepath.spec import Encoding, Input, InputSpec

# Limit the size of the aircraft class lookup, since it is saved with every model.
MAX_AIRCRAFT_TYPES = 50_000

VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class FeatureEncoder:
    """Holds the input spec, the categories of each categorical input, and the aircraft type-to-class lookup."""

    spec: InputSpec
    known_runways: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    aircraft_classes: Mapping[str, str]

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> FeatureEncoder:
        return cls(**{**data, "spec": InputSpec.from_dict(data["spec"])})

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def terms(self) -> np.ndarray:
        """The spec feature index and slot (category index) for each element of ``vector``."""
        feature_slots = [[NO_SLOT]] * len(self.spec.numeric_features)
        feature_slots += [
            range(len(self.categories[item.name])) for item in self.spec.encoded()
        ]
        return np.array(
            [
                (feature, slot)
                for feature, slots in enumerate(feature_slots)
                for slot in slots
            ]
        )

    def vector(self) -> Column:
        """Build the MLlib feature vector. It is sparse, so storage does not grow with the number of categories."""
        # Any numeric feature that is still null is an optional input without a fill rule.
        entries = [
            (str(i), f"coalesce({quoted(name)}, 0D)")
            for i, name in enumerate(self.spec.numeric_features)
        ]
        size = len(entries)
        for item in self.spec.encoded():
            entries.append((f"{size} + {quoted(item.slot)}", "1D"))
            size += len(self.categories[item.name])
        entries_sql = ", ".join(
            f"struct({index} AS index, {value} AS value)" for index, value in entries
        )
        active = f"filter(array({entries_sql}), entry -> entry.index IS NOT NULL)"
        vector_sql = f"struct(struct(0 AS type, {size} AS size, {active}.index AS indices, {active}.value AS values) AS vector)"
        # Spark SQL has no sparse vector constructor, so parse one from its serialised representation.
        return F.from_json(
            F.to_json(F.expr(vector_sql)), StructType().add("vector", VectorUDT())
        )["vector"]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as ``VECTOR_COLUMN``, unless that column already exists."""
        return (
            df
            if VECTOR_COLUMN in df.columns
            else df.withColumn(VECTOR_COLUMN, self.vector())
        )

    def slots(self, item: Input) -> dict[str, int]:
        """Map each known raw value of a categorical input to its category index."""
        indexed_categories = reversed(list(enumerate(self.categories[item.name])))
        slots = {
            category: slot
            for slot, category in indexed_categories
            if category is not None
        }
        if item.encoding == Encoding.AIRCRAFT_CLASS:
            return {
                value: slots[category]
                for value, category in self.aircraft_classes.items()
                if category in slots
            }
        return slots

    def matrix(self, filled_inputs: Sequence[pa.Array]) -> np.ndarray:
        """Build the feature matrix for a single-airport batch. See ``BatchEncoder.matrix``."""
        return BatchEncoder([self]).matrix(
            np.zeros(len(filled_inputs[0]), int), filled_inputs
        )


class BatchEncoder:
    """Applies several airports' encoders, which share one spec, to a whole Arrow batch at once.

    Spark subtracts timestamps via calendar objects and looks up categories by linear search, which
    costs more than tree inference. Rows that are converted to Arrow anyway are cheaper to encode there.
    """

    def __init__(self, encoders: Sequence[FeatureEncoder]):
        self.spec = encoders[0].spec
        self._texts, self._slots = {}, {}
        for item in self.spec.encoded():
            slot_maps = [encoder.slots(item) for encoder in encoders]
            vocabulary = list(
                dict.fromkeys(value for slots in slot_maps for value in slots)
            )
            self._texts[item.name] = pa.array(vocabulary, pa.string())
            # One row per encoder. The last column handles out-of-vocabulary values.
            slot_table = [
                [*(slots.get(value, np.nan) for value in vocabulary), np.nan]
                for slots in slot_maps
            ]
            self._slots[item.name] = np.array(slot_table, np.float32)

    def matrix(
        self, encoder_indices: np.ndarray, filled_inputs: Sequence[pa.Array]
    ) -> np.ndarray:
        """Encode filled inputs with each row's encoder. Matches ``add_features``, with NaN in place of null."""
        columns = dict(zip(self.spec.names, filled_inputs, strict=True))
        for item in self.spec.durations:
            micros = pc.subtract(columns[item.end], columns[item.start]).cast(
                pa.int64()
            )
            columns[item.name] = pc.divide(
                micros.cast(pa.float64(), safe=False), float(MICROS_PER_SECOND)
            )
        for item in self.spec.encoded():
            values = columns[item.name]
            indices = pc.index_in(
                values, self._texts[item.name].cast(values.type), skip_nulls=True
            )
            columns[item.slot] = pa.array(
                self._slots[item.name][
                    encoder_indices, indices.fill_null(-1).to_numpy()
                ]
            )
        return as_matrix([columns[name] for name in self.spec.features])


def add_features(
    df: DataFrame,
    spec: InputSpec,
    encoders: Sequence[FeatureEncoder],
    encoder_idx: Column,
) -> DataFrame:
    """Fill missing inputs in place and add the spec's features. ``encoder_idx`` selects each row's encoder."""
    categorical = spec.encoded()
    classes = lookup_constant(
        [encoder.aircraft_classes for encoder in encoders],
        "map<string, string>",
        encoder_idx,
    )
    values = [
        (
            F.try_element_at(classes, item.name)
            if item.encoding == Encoding.AIRCRAFT_CLASS
            else item.name
        )
        for item in categorical
    ]
    categories = [
        [encoder.categories[item.name] for item in categorical] for encoder in encoders
    ]
    strings = F.array(*values).cast("array<string>")
    # A separate lookup per input would make the generated code too large for the JVM to compile.
    positions = F.zip_with(
        lookup_constant(categories, "array<array<string>>", encoder_idx),
        strings,
        F.array_position,
    )
    return (
        add_durations(fill_missing(df, spec), spec)
        .withColumn("_places", positions)
        .withColumns(
            {
                item.slot: F.expr(f"int(nullifzero(_places[{i}]) - 1)")
                for i, item in enumerate(categorical)
            }
        )
        .drop("_places")
    )


def fit_encoders(
    df: DataFrame,
    airports: Sequence[Airport],
    spec: InputSpec,
    class_lookup: DataFrame,
    max_categories: int,
) -> dict[str, FeatureEncoder]:
    """Fit one encoder per airport, learning every airport's categories in a single pass over ``df``.

    Each category becomes a model feature. Raises ``ValueError`` if any airport exceeds ``max_categories``.
    """
    classes_df = class_lookup.filter("category IS NOT NULL").select(
        "aircraft_type", "category"
    )
    classes = dict(
        sorted(
            collect_bounded(
                classes_df, MAX_AIRCRAFT_TYPES, "aircraft types in the class lookup"
            )
        )
    )
    learned_columns = [item.name for item in spec.encoded(Encoding.LEARNED)]
    observed_categories: dict[tuple[str, str], list[str]] = {}
    if learned_columns:
        inputs_df = fill_missing(df, spec).select(AIRPORT, *learned_columns)
        categories_df = (
            inputs_df.unpivot(AIRPORT, learned_columns, "input", "category")
            .dropna()
            .distinct()
        )
        ranked_df = top_per_key(
            categories_df,
            [AIRPORT],
            ["input", "category"],
            max_categories + 1,
            "number",
        )
        for icao, name, category, rank in ranked_df.collect():
            if rank > max_categories:
                raise ValueError(
                    f"{icao} has more than {max_categories} categories; raise max_categories"
                )
            observed_categories.setdefault((icao, name), []).append(category)

    def get_categories(airport: Airport, name: str, encoding: Encoding) -> list[str]:
        if encoding == Encoding.KNOWN_RUNWAYS:
            return list(airport.known_runways)
        if encoding == Encoding.AIRCRAFT_CLASS:
            return sorted(set(classes.values()))
        return sorted(observed_categories.get((airport.airport_icao, name), ()))

    return {
        airport.airport_icao: FeatureEncoder(
            spec,
            list(airport.known_runways),
            {
                item.name: get_categories(airport, item.name, item.encoding)
                for item in spec.encoded()
            },
            classes,
        )
        for airport in airports
    }
