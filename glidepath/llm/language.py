"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit splits the languages into two classes. A binary naive
Bayes classifier over hashed byte n-grams predicts each bit. Codewords differ in many bits, so decoding
to the nearest one tolerates some classifier errors. Distance is a logistic loss, weighted by each
classifier's accuracy on each language (Escalera, Pujol and Radeva, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import (
    Columns,
    apply_arrow_udf,
    flatten_bytes,
    map_batches,
    segment_sums,
    slice_batch,
)
from glidepath.llm.rows import with_struct_fields
from glidepath.sources.scratch import workspace
from glidepath.sources.tables import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.55

NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 17
BUCKET_MULTIPLIER = np.uint32(0x9E3779B1)

# Probability mass spread uniformly over each class's buckets to handle unseen n-grams.
SMOOTHING = 0.01

# Overlapping n-grams are not independent evidence: each byte appears in this many of them.
OVERLAP = sum(NGRAM_BYTES)

# Non-letter ASCII bytes are word separators and map to 0.
LETTER_BYTES = np.array(
    [n if n > 127 or chr(n).isalpha() else 0 for n in range(256)], np.uint32
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted model. ``codewords`` (1 or -1) and ``trust`` have one row per language; ``weights`` has one per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's log odds for each text. Positive values predict a 1 bit."""
        buckets, offsets = _ngram_buckets(texts)
        logits = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            logits[:, bit] = (
                segment_sums(weights.take(buckets).sum(axis=0), offsets, np.float64)
                / OVERLAP
            )
        return logits

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Convert per-bit log odds to language probabilities using loss-weighted decoding."""
        losses = sum(
            np.logaddexp(0, -bit * log_odds) @ (self.trust * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice their loss difference is the mean log odds between them.
        likelihoods = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, sample_per_language: int = 5_000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Languages with more than ``sample_per_language`` rows are downsampled by hash to about that many full
    texts. Duplicate texts count once. If there are no valid rows, the model has no languages.
    """
    labelled = (
        docs.select("lang", "text").filter("lang IS NOT NULL").filter(_has_letter())
    )
    doc_counts = dict(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = tuple(sorted(doc_counts))
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codebook,
            np.zeros((0, 1 << BUCKET_BITS), np.float32),
            np.zeros(codebook.shape),
        )

    lang_index = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
        "int"
    )
    doc_count = F.lit([doc_counts[language] for language in languages])[lang_index]
    sampled_docs = labelled.filter(
        F.pmod(F.xxhash64("text"), doc_count) < sample_per_language
    )
    with workspace(docs.sparkSession, "languages") as store:
        sample = store(
            sampled_docs.select(
                lang_index.alias("language"), F.make_valid_utf8("text").alias("text")
            ).distinct()
        )
        ngram_counts = _sum_by_language(
            sample, _count_ngrams, (len(languages), 1 << BUCKET_BITS)
        )
        model = LanguageModel(
            languages,
            codebook,
            _bit_weights(ngram_counts, codebook),
            np.ones(codebook.shape),
        )
        correct_counts = (
            _sum_by_language(
                sample, partial(_count_correct_bits, model), codebook.shape
            )
            + 1
        )
    return replace(
        model, trust=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A prediction is ambiguous when competing codewords push its score below ``min_score``. Ties are
    broken by language name. Null texts, texts without letters, and all texts when the model has no
    languages are labelled ``und`` with score 0 and flagged as ambiguous.

    Texts are not truncated and rows are scored independently, so null ids, duplicate rows and empty
    tables pass through. Existing columns are preserved unless they share a name with an output column.
    """
    return with_struct_fields(docs, _prediction_column(docs, model, min_score))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, leaving the columns unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    return docs.filter(
        ~_prediction_column(docs, model, min_score)["ambiguous"]
        if model.languages
        else _has_letter()
    )


def codewords(num_languages: int, num_trials: int = 100) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to six, else the best-separated random code."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    balanced_code = np.tile(
        np.resize([1, -1], (num_languages, 1)), math.ceil(10 * math.log2(num_languages))
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(num_trials))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and byte position, and the per-text offsets.

    N-grams with two consecutive separators map to bucket 0, which has no weight. Each text is
    padded with a separator at both ends, so this also excludes n-grams that span two texts.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = np.insert(LETTER_BYTES[data], np.repeat(offsets, 2)[1:-1], 0)
    num_bytes = len(letters)
    letters = np.pad(letters, (0, max(NGRAM_BYTES)))
    packed = letters[:num_bytes]
    is_valid = np.ones(num_bytes, bool)
    buckets = []
    for length in range(2, max(NGRAM_BYTES) + 1):
        packed = packed << 8 | letters[length - 1 : num_bytes + length - 1]
        is_valid &= packed & 0xFFFF > 0
        if length in NGRAM_BYTES:
            buckets.append(
                ((packed + length) * BUCKET_MULTIPLIER >> 32 - BUCKET_BITS) * is_valid
            )
    return np.array(buckets, np.intp), offsets + 2 * np.arange(len(offsets))


def _sum_by_language(
    sample: DataFrame,
    count_fn: Callable[[int, pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``count_fn(language, texts)`` over all batches into a matrix with one row per language."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "text")
        ):
            for language in chunk["language"].unique().to_pylist():
                texts = chunk["text"].filter(pc.equal(chunk["language"], language))
                sums[language] = sums.get(language, 0) + count_fn(language, texts)
        for language, counts in sums.items():
            yield [language * shape[1] + np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_batches(sample, sum_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    collected = totals.toArrow()
    sums = np.zeros(shape)
    sums.flat[collected["cell"].to_numpy()] = collected["n"].to_numpy()
    return sums


def _count_ngrams(_: int, texts: pa.Array) -> np.ndarray:
    counts = np.bincount(_ngram_buckets(texts)[0].ravel(), minlength=1 << BUCKET_BITS)
    counts[0] = 0
    return counts


def _count_correct_bits(
    model: LanguageModel, language: int, texts: pa.Array
) -> np.ndarray:
    return (model.log_odds(texts) * model.codewords[language] > 0).sum(axis=0)


def _bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute n-gram log-likelihood ratios between each bit's two classes, weighting languages equally."""
    freqs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    positive, negative = (
        (mask / mask.sum(axis=0)).T @ freqs + SMOOTHING / freqs.shape[1]
        for mask in (codebook > 0, codebook < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> Column:
    text = F.when(_has_letter(), F.make_valid_utf8("text"))
    schema = "lang_pred string, score double, ambiguous boolean"
    return apply_arrow_udf(
        docs.sparkSession, partial(_predict, model, min_score), schema, text
    )


def _predict(model: LanguageModel, min_score: float, texts: pa.Array) -> Columns:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    ambiguous = np.ones(len(texts), bool)
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    if model.languages and is_valid.any():
        probabilities = model.decode(model.log_odds(texts.drop_null()))
        labels[is_valid] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[is_valid] = probabilities.max(axis=1)
        ambiguous[is_valid] = scores[is_valid] < min_score
    return [labels, scores, ambiguous]
