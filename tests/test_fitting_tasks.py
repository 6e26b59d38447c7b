"""Test how training data is partitioned across Spark tasks."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from glidepath.models.ensembles import GBTRegressor, RandomForestRegressor
from glidepath.models.regressors import BoostedTrees, Forest, Passthrough
from glidepath.models.training import Trainer
from glidepath.plans.run import Run
from glidepath.settings import DEFAULTS
from glidepath.spec import LABEL, LANDING_SPEC
from tests.support import physical_plan

AIRPORT_CODE = "XAAA"


@pytest.fixture(scope="module")
def trainer(spark, awkward_dir):
    """Return a Trainer with 20,000 synthetic training rows for one airport."""
    run = Run.open(spark, awkward_dir, [AIRPORT_CODE], replace(DEFAULTS, folds=2))
    timestamp = F.expr(
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + id * INTERVAL '30' SECOND"
    )
    input_columns = {
        field.name: F.lit("A") if field.type == "string" else timestamp
        for field in LANDING_SPEC.inputs
    }
    key_and_label_columns = {
        "airport_icao": F.lit(AIRPORT_CODE),
        "gufi": F.expr("string(id % 10)"),
        LABEL: F.expr("double(id % 7)"),
    }
    return Trainer(
        spark.range(20_000).withColumns(input_columns | key_and_label_columns),
        run.scope,
        run.parameters,
        run.class_lookup(),
    )


@pytest.fixture
def fitted_in(monkeypatch):
    """Stub ensemble fitting and record the model kind and input partition count of each call."""
    fit_calls = []
    for regressor_cls in (Forest, BoostedTrees):
        monkeypatch.setattr(
            regressor_cls,
            "fit",
            lambda self, df, *_: fit_calls.append(
                (self.kind, df.rdd.getNumPartitions())
            ),
        )
    return fit_calls


def test_boosting_uses_few_partitions_for_small_input(trainer, fitted_in):
    trainer.fit(AIRPORT_CODE, [BoostedTrees()])
    assert fitted_in == [("boosted", 2)]


def test_boosting_cross_validation_folds_use_few_partitions(trainer, fitted_in):
    trainer.fit(AIRPORT_CODE, [BoostedTrees(rounds=25), BoostedTrees(rounds=50)])
    assert fitted_in == [("boosted", 2)] * 3


def test_mixed_search_uses_per_model_partition_counts_and_shared_folds(
    trainer, fitted_in
):
    fit_result = trainer.fit(AIRPORT_CODE, [Passthrough(), Forest(), BoostedTrees()])
    assert sorted(fitted_in) == [("boosted", 2)] * 2 + [("forest", 4)] * 2
    assert (
        len({trial.fold_errors["mean_absolute_error"] for trial in fit_result.trials})
        == 1
    )


def capture_input_plans(estimator_cls, monkeypatch):
    plans, original_fit = [], estimator_cls.fit
    monkeypatch.setattr(
        estimator_cls,
        "fit",
        lambda self, df: plans.append(physical_plan(df)) or original_fit(self, df),
    )
    return plans


def test_boosting_truncates_input_query_plan(trainer, monkeypatch):
    plans = capture_input_plans(GBTRegressor, monkeypatch)
    trainer.fit(AIRPORT_CODE, [BoostedTrees(rounds=1, max_depth=1)])
    (plan,) = plans
    assert "Scan ExistingRDD" in plan and "Project" not in plan


def test_size_check_accepts_forest_within_limit_on_cross_validation_folds(trainer):
    trainer.check_sizes([Forest(), Forest(trees=300, min_leaf_rows=1, max_depth=30)])


def test_cross_validation_folds_reuse_precomputed_feature_vectors(trainer, monkeypatch):
    plans = capture_input_plans(RandomForestRegressor, monkeypatch)
    trainer.fit(AIRPORT_CODE, [Passthrough(), Forest(trees=1, max_depth=1)])
    assert len(plans) >= 2 and not any("json" in plan.lower() for plan in plans)
