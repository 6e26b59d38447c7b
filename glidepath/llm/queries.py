"""Queries that run each corpus operator over full stored tables, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.batches import text_bytes
from glidepath.llm.bpe import encode_texts
from glidepath.llm.decontamination import benchmark_overlap
from glidepath.llm.grid_join import cluster_embeddings
from glidepath.llm.inputs import (
    default_vocabulary,
    in_fold,
    get_pseudonym_secret,
    read_table,
)
from glidepath.llm.jaccard import jaccard_classes
from glidepath.llm.language import fit_languages, identify_languages
from glidepath.llm.licenses import scan_licenses
from glidepath.llm.pseudonyms import pseudonymise
from glidepath.llm.quality import document_statistics, fit_quality, score_quality
from glidepath.llm.repeats import remove_repeats
from glidepath.llm.sharding import assign_shards, assign_slots, build_regular_tree
from glidepath.sources.scratch import materialize


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII values replaced."""
    docs = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    count = F.size("replaced").cast("long")
    return docs.select(
        "doc_id",
        "text",
        count.alias("n_replaced"),
        _join_sorted_distinct(F.col("replaced")).alias("kinds"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's MIT, Apache and GPL mentions (the base findings) and list all its license labels."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _join_sorted_distinct(F.col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard (based only on its id), its slot there, and its shard with ``n_shards + 1``.

    ``size`` is the text length in bytes plus one for a separator. Null text has the size and checksum of empty text.
    """
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    sharded = assign_shards(metadata, build_regular_tree(n_shards))
    resharded = materialize(
        assign_shards(sharded, build_regular_tree(n_shards + 1), name="grown_shard"),
        "shards",
    )
    with_slots = assign_slots(resharded, metadata.columns)
    return with_slots.select(
        *metadata.columns, F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity >= 0.93, and return each one's links and component."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out a quarter from training."""
    features = materialize(
        document_statistics(read_table(spark, data_dir, "documents")), "statistics"
    )
    held_out = in_fold(2, 4)
    model = fit_quality(
        features, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, default_vocabulary(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
