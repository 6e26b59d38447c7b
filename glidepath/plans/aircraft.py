"""The lookup from aircraft type to class."""

from __future__ import annotations

from pyspark.sql import DataFrame

from glidepath.functions.columns import all_not_null
from glidepath.operators.encoding import CategoryVocabulary
from glidepath.operators.joins import join_dimension
from glidepath.operators.per_key import deduplicate_by_key


def class_lookup(aircraft_classes: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained list to one ``category`` per aircraft type, keeping the last record."""
    valid_records = aircraft_classes.filter(all_not_null("aircraft_type"))
    return deduplicate_by_key(
        valid_records, ["aircraft_type"], "record_id", "last"
    ).select("aircraft_type", "category")


def with_aircraft_class_index(
    df: DataFrame,
    type_col: str,
    lookup: DataFrame,
    vocabulary: CategoryVocabulary,
    index_col: str,
) -> DataFrame:
    """Add each row's ``category`` and its index in ``vocabulary``; both are null for an unlisted type."""
    classified = join_dimension(
        df, lookup.withColumnRenamed("aircraft_type", type_col), [type_col]
    )
    return vocabulary.add_slot(classified, "category", index_col)


def build_class_vocabulary(lookup: DataFrame) -> CategoryVocabulary:
    return CategoryVocabulary(lookup, [], ["category"])
