"""Tests for fitted models: MLlib parity, held-out accuracy, hyperparameter search, persistence and streaming."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from glidepath.models import corrections, lasso
from glidepath.models.corrections import correction_seconds, size_in_bytes
from glidepath.models.ensembles import (
    GBTRegressor,
    RandomForestRegressor,
    extract_trees,
)
from glidepath.models.landing import score_by_airport
from glidepath.models.regressors import (
    BoostedTrees,
    Forest,
    Lasso,
    Passthrough,
    expand_param_grid,
)
from glidepath.models.search import assign_folds
from glidepath.models.training import Trainer, fitting_rows
from glidepath.plans.run import Run
from glidepath.settings import DEFAULTS, FOREST_PARAM_GRID
from glidepath.sources.scratch import materialize
from glidepath.spec import ESTIMATE, LABEL, LANDING_SPEC
from tests.support import assert_same_rows, table, to_sorted_tuples

BUSIEST_AIRPORT = "XQVA"
KEY_COLUMNS = ["airport_icao", "gufi", "ts"]


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    return Run.open(spark, sample_dir)


@pytest.fixture(scope="module")
def training(run):
    return materialize(run.training_table(), "training")


@pytest.fixture(scope="module")
def trainer(run, training):
    return Trainer.on_sample(training, run.scope, run.parameters, run.class_lookup())


def assert_beats_baselines_on_test_set(scores_df, trainer, training):
    """Assert that test MAE beats both the raw estimate and a trivial baseline that adds each airport's mean error."""
    bias_df = trainer.features.groupBy("airport_icao").agg(
        F.expr(f"avg({LABEL} - {ESTIMATE}) AS bias"), F.expr("count(*) AS fitting_rows")
    )
    test_df = (
        scores_df.join(bias_df, "airport_icao")
        .where("split = 'test' AND fitting_rows >= 200")
        .dropna()
    )
    prediction_exprs = (
        "predicted_seconds",
        "estimate_seconds + bias",
        "estimate_seconds",
    )
    model_mae, debiased_mae, estimate_mae = test_df.selectExpr(
        *(f"avg(abs({expr} - actual_seconds))" for expr in prediction_exprs)
    ).first()
    assert model_mae < min(debiased_mae, 0.8 * estimate_mae)
    assert_same_rows(
        scores_df.select(*KEY_COLUMNS, "split"), training.select(*KEY_COLUMNS, "split")
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (RandomForestRegressor, {"numTrees": 7, "maxDepth": 12}),
        (GBTRegressor, {"maxIter": 3, "maxDepth": 2}),
    ],
    ids=["forest", "boosted"],
)
def test_extracted_tree_predictions_match_mllib(spark, trainer, kind, settings):
    encoder = trainer.encoders[BUSIEST_AIRPORT]
    train_df = trainer.features.where(
        F.col("airport_icao") == BUSIEST_AIRPORT
    ).withColumn("features", encoder.vector())
    ensemble = kind(labelCol=LABEL, **settings).fit(train_df)
    weights = ensemble.treeWeights if kind is GBTRegressor else [1 / 7] * 7
    trees = extract_trees(spark, ensemble, weights, encoder.terms)
    correction_col = correction_seconds(spark, [trees], F.lit(0), encoder.spec.features)
    actual, expected = np.array(
        ensemble.transform(train_df).select(correction_col, "prediction").collect()
    ).T
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize(
    ("whole", "part"),
    [
        (
            Forest(trees=3, max_features="all", max_depth=6),
            Forest(trees=3, max_features="all", max_depth=2),
        ),
        (BoostedTrees(rounds=4), BoostedTrees(rounds=2)),
    ],
    ids=["forest", "boosted"],
)
def test_truncated_model_matches_directly_fitted_model(trainer, whole, part):
    train_df = trainer.features.where(F.col("airport_icao") == BUSIEST_AIRPORT)
    encoder = trainer.encoders[BUSIEST_AIRPORT]
    features = train_df.select(*LANDING_SPEC.features).toPandas().to_numpy(float)
    full_model = whole.fit(train_df, encoder, 1)
    direct_model = part.fit(train_df, encoder, 1)
    truncated = part.part_of(full_model)
    assert len(truncated.value) == len(direct_model.value) and size_in_bytes(
        truncated
    ) < 0.8 * size_in_bytes(full_model)
    assert part.fitted_through([part, whole]) == whole
    np.testing.assert_allclose(
        truncated.predict(features), direct_model.predict(features)
    )


def test_forest_without_splits_approximates_mean_residual(trainer):
    train_pdf = trainer.features.where(
        F.col("airport_icao") == BUSIEST_AIRPORT
    ).toPandas()
    full_forest = trainer.fit(
        BUSIEST_AIRPORT, [Forest(trees=40, min_split_rows=10**6)]
    ).model.correction
    truncated_forest = Forest(trees=20, min_split_rows=10**6).part_of(full_forest)
    for forest in (full_forest, truncated_forest):
        (prediction,) = set(
            forest.predict(train_pdf[LANDING_SPEC.features].to_numpy(float))
        )
        assert prediction == pytest.approx(
            (train_pdf[LABEL] - train_pdf[ESTIMATE]).mean(), rel=0.1
        )


def test_fitting_uses_only_valid_sampled_train_rows(run, training):
    corrupted_df = training.withColumn(
        LABEL, F.expr(f"if(split = 'train' AND train_sample, {LABEL}, 0)")
    )
    assert_same_rows(
        *(
            fitting_rows(df, run.scope, run.parameters)
            for df in (training, corrupted_df)
        )
    )


def test_handles_airports_with_zero_or_one_training_row(run, training, trainer):
    single_row_df = materialize(
        trainer.rows.where(F.col("airport_icao") == BUSIEST_AIRPORT).limit(1), "row"
    )
    single_row_trainer = Trainer(
        single_row_df, run.scope, run.parameters, run.class_lookup()
    )
    for grid in (
        expand_param_grid("forest", {"trees": [2, 3]}),
        [BoostedTrees(rounds=2)],
        [Lasso()],
    ):
        scored_df = score_by_airport(
            training,
            {
                code: single_row_trainer.fit(code, grid).model
                for code in run.scope.codes
            },
        )
        assert to_sorted_tuples(
            scored_df.dropna(subset="predicted_seconds")
            .select("airport_icao")
            .distinct()
        ) == [(BUSIEST_AIRPORT,)]
        assert (
            scored_df.where("refusal = 'no_model'").count()
            == training.where(F.col("airport_icao") != BUSIEST_AIRPORT).count()
        )


def test_cross_validation_prefers_deeper_forest_over_constant_model(trainer):
    fit = trainer.fit(
        BUSIEST_AIRPORT,
        expand_param_grid(
            "forest", {"trees": 10, "max_features": "all", "max_depth": [0, 5]}
        ),
    )
    assert fit.model.regressor.max_depth == 5
    assert [len(trial.fold_errors["mean_absolute_error"]) for trial in fit.trials] == [
        5,
        5,
    ]


def test_full_forest_grid_needs_only_four_fits_per_fold():
    assert DEFAULTS.models["forest"] == FOREST_PARAM_GRID
    grid = expand_param_grid("forest", FOREST_PARAM_GRID)
    assert (len(grid), len({candidate.fitted_through(grid) for candidate in grid})) == (
        48,
        4,
    )


@pytest.mark.parametrize("flights", [5, 6, 8, 40])
def test_folds_are_grouped_by_flight_and_balanced(spark, flights):
    rows = [(f"F{flight}", 30 * n) for flight in range(flights) for n in range(4)]
    assignments = to_sorted_tuples(
        assign_folds(table(spark, "gufi string, ts timestamp_ntz", rows), 5, 1)
        .drop("ts")
        .distinct()
    )
    fold_sizes = np.bincount([fold for _, fold in assignments], minlength=5)
    assert len(assignments) == flights and fold_sizes.min() >= max(
        fold_sizes.max() - 1, 1
    )


def test_fold_errors_match_numpy_and_search_metric_selects_model(run, trainer):
    mse_params = replace(run.parameters, search_metric="mean_squared_error")
    fit = Trainer(trainer.rows, run.scope, mse_params, run.class_lookup()).fit(
        BUSIEST_AIRPORT, [Passthrough(), Lasso(alpha=1e12)], ["median_absolute_error"]
    )
    train_pdf = assign_folds(
        trainer.features.where(F.col("airport_icao") == BUSIEST_AIRPORT),
        5,
        run.parameters.seed,
    ).toPandas()
    residuals = (train_pdf[LABEL] - train_pdf[ESTIMATE]).to_numpy()
    folds = train_pdf.fold.to_numpy()
    for trial, fits_intercept in zip(fit.trials, (False, True), strict=True):
        errors_by_fold = [
            residuals[folds == n] - fits_intercept * residuals[folds != n].mean()
            for n in range(5)
        ]
        assert trial.fold_errors["mean_squared_error"] == pytest.approx(
            [np.mean(errors**2) for errors in errors_by_fold]
        )
        assert trial.fold_errors["median_absolute_error"] == pytest.approx(
            [np.median(abs(errors)) for errors in errors_by_fold]
        )
    assert fit.chosen_by == "mean_squared_error"
    assert (
        fit.model.regressor
        == min(fit.trials, key=lambda trial: trial.cv_error(fit.chosen_by)).candidate
    )


def test_single_leaf_tree_with_squared_loss_predicts_mean_residual(trainer):
    train_df = trainer.features.where(F.col("airport_icao") == BUSIEST_AIRPORT)
    is_outlier = F.col("ts") == train_df.agg(F.min("ts").cast("string")).first()[0]
    train_df = train_df.withColumn(
        LABEL, F.col(ESTIMATE) + F.when(is_outlier, 30_000).otherwise(0)
    )
    model = BoostedTrees(rounds=1, max_depth=0, loss="squared").fit(
        train_df, trainer.encoders[BUSIEST_AIRPORT], 1
    )
    assert model.predict(np.zeros((1, len(LANDING_SPEC.features)))) == pytest.approx(
        [30_000 / train_df.count()]
    )


def test_seeded_forest_is_deterministic_across_core_counts(run, training, monkeypatch):
    train_df = materialize(
        fitting_rows(training, run.scope, run.parameters, sampled_only=False), "rows"
    )
    unsampled_trainer = Trainer(train_df, run.scope, run.parameters, run.class_lookup())
    forests = []
    assert unsampled_trainer.row_counts[BUSIEST_AIRPORT] > 4_000
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forests.append(
            unsampled_trainer.fit(
                BUSIEST_AIRPORT, [Forest(trees=3, max_depth=4)]
            ).model.correction
        )
    np.testing.assert_allclose(forests[0].value, forests[1].value)


def test_exceeding_limits_raises_including_for_single_airport_scope(
    spark, sample_dir, run, trainer, monkeypatch
):
    category_limit = (
        sum(
            len(trainer.encoders[BUSIEST_AIRPORT].categories[item.name])
            for item in LANDING_SPEC.encoded("learned")
        )
        - 1
    )
    for scope in (run.scope, Run.open(spark, sample_dir, [BUSIEST_AIRPORT]).scope):
        with pytest.raises(
            ValueError, match=f"has more than {category_limit} categories"
        ):
            Trainer(
                scope.attach(trainer.rows),
                scope,
                replace(DEFAULTS, max_categories=category_limit),
                run.class_lookup(),
            )
    with pytest.raises(ValueError, match="too many for one model"):
        trainer.fit(
            BUSIEST_AIRPORT, [Forest(trees=100_000, min_leaf_rows=1, max_depth=30)]
        )
    forest = trainer.fit(BUSIEST_AIRPORT, [Forest(trees=2)]).model
    monkeypatch.setattr(corrections, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large to send"):
        forest.transform(trainer.rows)
    monkeypatch.setattr(lasso, "MAX_SWEEPS", 1)
    with pytest.raises(ValueError, match="not converged"):
        trainer.fit(BUSIEST_AIRPORT, [Lasso()])


def test_scoring_rejects_models_with_different_specs(trainer, training):
    first_model, second_model = (
        trainer.fit(BUSIEST_AIRPORT, [Passthrough()]).model for _ in range(2)
    )
    second_model.encoder = replace(
        second_model.encoder, spec=replace(LANDING_SPEC, label_limits=(0, 1))
    )
    with pytest.raises(ValueError, match="different input specs"):
        score_by_airport(training, {"XQVA": first_model, "XQLB": second_model})


def compute_min_lasso_objective(predictors, response, alpha):
    """Return the minimum lasso objective, approximated with 2,000 coordinate descent sweeps."""
    x = predictors - predictors.mean(axis=0)
    y = response - response.mean()
    gram = x.T @ x / len(y)
    correlation = x.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        for j in np.flatnonzero(gram.diagonal() > 1e-12):
            rho = correlation[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / gram[j, j]
    return np.mean((y - x @ weights) ** 2) / 2 + alpha * np.abs(weights).sum()
