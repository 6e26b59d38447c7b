"""Test that features encoded in Arrow for scoring match those encoded in Spark for training."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from glidepath.models.corrections import as_matrix
from glidepath.models.encoder import BatchEncoder, FeatureEncoder, add_features
from glidepath.spec import LANDING_SPEC
from tests.support import table


@pytest.mark.parametrize(
    ("categories", "classes"),
    [
        (["b", "UNKN", "a", "b", "é"], {"a": "é", "b": "unlisted", "UNKN": "a"}),
        ([], {}),
    ],
)
def test_arrow_batch_features_match_spark_features(spark, categories, classes):
    rng, spec = random.Random(0), LANDING_SPEC
    texts = [None, "", " ", "a", "a ", "A", "b", "é", "new"]
    times = [None, 0, 0.000001, 3600.5, -2e9, 1e11]
    rows = [
        [
            rng.choice(texts if field.type == "string" else times)
            for field in spec.inputs
        ]
        for _ in range(300)
    ]
    df = table(
        spark, ", ".join(f"{field.name} {field.type}" for field in spec.inputs), rows
    )
    encoder = FeatureEncoder(
        spec, categories, {field.name: categories for field in spec.encoded()}, classes
    )
    (batch,) = (
        add_features(df, spec, [encoder], F.lit(0))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    actual = encoder.matrix(batch.select(spec.names).columns)
    np.testing.assert_array_equal(
        actual, as_matrix(batch.select(spec.features).columns)
    )


def test_multi_airport_batch_is_encoded_with_per_airport_categories(spark):
    rng, spec = random.Random(1), LANDING_SPEC
    texts = [None, " ", "a", "b", "c", "new"]
    times = [None, 0, 3600.5]
    rows = [
        [
            n % 3,
            *(rng.choice(texts if field.encoding else times) for field in spec.inputs),
        ]
        for n in range(300)
    ]
    df = table(
        spark,
        ", ".join(
            ["place int", *(f"{field.name} {field.type}" for field in spec.inputs)]
        ),
        rows,
    )
    encoders = [
        FeatureEncoder(
            spec,
            categories,
            {field.name: categories for field in spec.encoded()},
            classes,
        )
        for categories, classes in [
            (["a", "b"], {"c": "b"}),
            (["UNKN", None, "c", "a"], {"a": "c"}),
            ([], {}),
        ]
    ]
    (batch,) = (
        add_features(df, spec, encoders, F.col("place"))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    actual = BatchEncoder(encoders).matrix(
        batch["place"].to_numpy(), batch.select(spec.names).columns
    )
    np.testing.assert_array_equal(
        actual, as_matrix(batch.select(spec.features).columns)
    )
