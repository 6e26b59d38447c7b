"""Pin a training table's inputs so that it can be reproduced after the source feeds change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from glidepath.jobs.engineer import store_training_table
from glidepath.jobs.outputs import Outputs
from glidepath.operators.joins import join_dimension
from glidepath.plans.classifiers import ClassifierStore
from glidepath.plans.run import Run
from glidepath.plans.scope import AIRPORT, Scope
from glidepath.session import map_concurrently
from glidepath.settings import DEFAULTS, Parameters
from glidepath.sources.filesystem import make_timestamped_name
from glidepath.sources.schemas import EXTRACT_SCHEMAS
from glidepath.sources.scratch import frees_scratch
from glidepath.sources.tables import Sources, create_local_dataframe

# Tables supplied by other teams. They are pinned as is, alongside the extracts.
EXTERNAL_INPUTS = ("runway_features", "aircraft_classes")
DATASETS = (*EXTRACT_SCHEMAS, *EXTERNAL_INPUTS)


@dataclass(frozen=True)
class PinnedSources(Sources):
    """Reads one pinned version of each of the ``DATASETS`` from an output directory. Raw feeds are unavailable."""

    versions: Mapping[str, str]

    def table(self, name: str) -> DataFrame:
        return (
            Outputs(self.spark, self.data_dir)
            .extract_versions(name)
            .load(self.versions[name])
        )

    def extract(self, name: str, scope: Scope) -> DataFrame:
        return scope.attach(self.table(name))


def pin_inputs(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Save a new CSV version of the extracts and external inputs; return each ``dataset`` and its ``version``.

    If ``classifier_dir`` is not set, the classifier rules are also saved as pipelines.
    """
    run = Run.open(spark, data, airports, parameters)
    outputs = Outputs(spark, output_dir)
    if not parameters.classifier_dir:
        model_uris = filter(None, run.scope.model_uris.values())
        ClassifierStore(spark, outputs.path_of("classifiers")).save_rules(
            run.sources.table("runway_model"), model_uris
        )
    version = save_version(run, outputs, DATASETS)
    version_rows = [{"dataset": name, "version": version} for name in DATASETS]
    return create_local_dataframe(spark, version_rows, "dataset string, version string")


def save_version(run: Run, outputs: Outputs, datasets: Sequence[str]) -> str:
    """Save the datasets under a single new timestamped version and return its name."""
    version = make_timestamped_name()

    def save_dataset(name: str) -> None:
        df = run.sources.table(name) if name in EXTERNAL_INPUTS else run.extract(name)
        outputs.extract_versions(name).save(
            run.scope.attach(df) if AIRPORT in df.columns else df, version
        )

    map_concurrently(run.spark, save_dataset, datasets)
    return version


@frees_scratch
def build_from_pinned_inputs(
    spark: SparkSession,
    data: str | Sources,
    output_dir: str,
    airports: Sequence[str] | None = None,
    parameters: Parameters = DEFAULTS,
    *,
    input_version: str | Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``build_training_table``, but read the inputs that ``pin_inputs`` saved in ``output_dir``.

    Airports still come from ``data``. ``input_version`` is either one version for all datasets or a
    mapping of dataset to version; unspecified datasets use their latest version. Raises if a version
    is unknown or a classifier has not been saved.
    Returns the stored table, enriched with each row's classifier URI and aircraft class.
    """
    outputs = Outputs(spark, output_dir)
    requested = (
        dict.fromkeys(DATASETS, input_version)
        if isinstance(input_version, str)
        else input_version or {}
    )
    if unknown := sorted(requested.keys() - set(DATASETS)):
        raise ValueError(f"unknown dataset: {', '.join(unknown)}")
    versions = {
        name: outputs.extract_versions(name).resolve(requested.get(name))
        for name in DATASETS
    }
    pinned = PinnedSources(spark, outputs.path, versions)
    parameters = replace(
        parameters,
        classifier_dir=parameters.classifier_dir or outputs.path_of("classifiers"),
    )
    run = replace(
        Run.open(spark, data, airports, parameters),
        sources=pinned,
        saved_extract=pinned.extract,
    )

    training_df = store_training_table(run, outputs, versions)
    classes_df = outputs.load_class_lookup().withColumnRenamed(
        "category", "aircraft_class"
    )
    enriched_df = join_dimension(
        run.scope.attach(training_df, "arr_rwy_model_uri"),
        classes_df,
        ["aircraft_type"],
    )
    return enriched_df.select(
        *training_df.columns, "arr_rwy_model_uri", "aircraft_class"
    )
