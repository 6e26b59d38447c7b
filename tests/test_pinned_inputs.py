"""Tests for building from pinned input versions and saved runway classifiers."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

from glidepath.jobs import engineer, engineer_sql, pinned
from glidepath.jobs.outputs import Outputs
from glidepath.plans.classifiers import ClassifierStore
from glidepath.settings import DEFAULTS
from glidepath.sources.schemas import SOURCE_SCHEMAS
from glidepath.sources.stored import MissingOutputError
from glidepath.spec import PREDICTED_RUNWAY
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    to_sorted_tuples,
    write_tables,
)


def test_rebuilds_from_pinned_version_without_source_feeds(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "output")
    airports_only_dir = write_tables(
        tmp_path, {"airports": make_edge_case_tables()["airports"]}
    )
    old_versions = dict(pinned.pin_inputs(spark, awkward_dir, output_dir).collect())
    pinned.pin_inputs(spark, airports_only_dir, output_dir)

    rebuilt_df = pinned.build_from_pinned_inputs(
        spark, airports_only_dir, output_dir, input_version=old_versions["track_feed"]
    )
    assert_same_rows(
        rebuilt_df.drop("train_sample"),
        run_sql(awkward_dir, engineer_sql.TRAINING_TABLE_WITH_LINEAGE),
    )
    assert (
        Outputs(spark, output_dir).table("training").tags()["XAAA"]["extract_versions"]
        == old_versions
    )
    assert pinned.build_from_pinned_inputs(
        spark, airports_only_dir, output_dir
    ).isEmpty()


def fit_runway_classifier(spark, runway):
    """Fit a pipeline that predicts ``runway`` for meter fix ALPHA and runway 5 for BRAVO."""
    stages = [
        StringIndexer(
            inputCol="arrival_meter_fix", outputCol="fix", handleInvalid="keep"
        ),
        VectorAssembler(inputCols=["fix"], outputCol="features"),
        DecisionTreeClassifier(),
        IndexToString(
            inputCol="prediction", outputCol=PREDICTED_RUNWAY, labels=[runway, "5"]
        ),
    ]
    train_df = table(
        spark, "arrival_meter_fix string, label int", [("ALPHA", 0), ("BRAVO", 1)] * 3
    )
    return Pipeline(stages=stages).fit(train_df)


def test_each_airport_uses_its_saved_classifier_and_records_model_uri(spark, tmp_path):
    tables = make_edge_case_tables()
    uris = {"XAAA": "models:/north/7", "XBBB": "runs:/south/model", "XCCC": None}
    tables["airports"] = [
        {**row, "arr_rwy_model_uri": uris[row["airport_icao"]]}
        for row in tables["airports"]
    ]
    feeds_dir = write_tables(tmp_path / "feeds", tables)
    output_dir = str(tmp_path / "output")
    parameters = replace(DEFAULTS, classifier_dir=str(tmp_path / "classifiers"))
    store = ClassifierStore(spark, parameters.classifier_dir)
    store.save(uris["XAAA"], fit_runway_classifier(spark, "02"))
    with pytest.raises(
        MissingOutputError, match="no runway classifier runs:/south/model"
    ):
        store.by_airport(uris)

    store.save(uris["XBBB"], fit_runway_classifier(spark, "20"))
    training_df = engineer.build_training_table(
        spark, feeds_dir, output_dir, parameters=parameters
    )
    predictions = to_sorted_tuples(
        training_df.select("airport_icao", PREDICTED_RUNWAY).dropna().distinct()
    )
    assert predictions == [("XAAA", "02"), ("XAAA", "5"), ("XBBB", "20"), ("XBBB", "5")]
    assert (
        Outputs(spark, output_dir).table("training").tags()["XAAA"]["runway_models"]
        == uris
    )


def test_saved_rules_match_special_characters_literally(spark, tmp_path):
    fixes = ["it's", "back\\slash", '"', "${x}", "__THIS__", "é", ""]
    rules_df = table(
        spark,
        SOURCE_SCHEMAS["runway_model"],
        [("m:/1", "c", fix, fix + "!") for fix in fixes],
    )
    features_df = table(
        spark,
        "airport_configuration string, arrival_meter_fix string",
        [("c", fix) for fix in fixes],
    )
    store = ClassifierStore(spark, str(tmp_path))
    store.save_rules(rules_df, ["m:/without rules"])
    assert to_sorted_tuples(
        store.load("m:/1").transform(features_df)
    ) == to_sorted_tuples(rules_df.drop("model_uri"))
    assert store.load("m:/without rules").transform(features_df).dropna().isEmpty()
