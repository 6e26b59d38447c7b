"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.bpe import encode_texts
from glidepath.llm.decontamination import drop_contaminated
from glidepath.llm.inputs import (
    default_vocabulary,
    in_fold,
    get_pseudonym_secret,
    read_table,
)
from glidepath.llm.jaccard import drop_near_duplicates
from glidepath.llm.language import drop_unidentified, fit_languages
from glidepath.llm.pseudonyms import pseudonymise_column
from glidepath.session import build_session
from glidepath.sources.scratch import materialize, workspace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop texts with no letters or no clear language."""
    return drop_unidentified(docs, fit_languages(docs.filter(~in_fold(0, 5))))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymise_column("text", get_pseudonym_secret(spark))["text"]
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 digest of the decoded bytes."""
    return encode_texts(docs, default_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_values),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--to", required=True, help="new folder for the token ids, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.to)


if __name__ == "__main__":
    main()
