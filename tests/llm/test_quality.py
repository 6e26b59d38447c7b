import zlib

import numpy as np
import pyarrow as pa
import pytest

from glidepath.llm import queries
from glidepath.llm.quality import (
    MIN_VARIANCE,
    document_statistics,
    fit_quality,
    score_quality,
)
from glidepath.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
)
from tests.support import table

# Synthetic corpus in which every third document is low quality.
LOW_QUALITY_TRANSFORMS = (
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: text[:9] * 40,
)
ROWS = [
    (
        n,
        (
            make_random_text(n, 30 + n)
            if n % 3
            else LOW_QUALITY_TRANSFORMS[n // 3 % 3](make_random_text(n, 30 + n))
        ),
    )
    for n in range(180)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(120)]


def fit_and_score(spark, rows, labels):
    statistics_df = document_statistics(make_documents(spark, rows))
    labels_df = table(
        spark,
        "doc_id bigint, quality int, statistics string",
        [(*label, "clash") for label in labels],
    )
    return score_quality(
        statistics_df, fit_quality(statistics_df, labels_df, pooling=0.2, shrinkage=0.3)
    )


def test_scores_match_reference_discriminant_and_classify_unseen_documents(spark):
    ignored_labels = [(None, 1), (150, None), (151, 7), (5000, 0), *LABELS[:9]]
    scores = [
        score
        for _, score in sorted(
            fit_and_score(spark, ROWS, LABELS + ignored_labels).collect()
        )
    ]
    features = text_statistics(pa.array([text for _, text in ROWS]))
    groups = [
        features[[n for n, label in LABELS if label == quality]] for quality in (0, 1)
    ]
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / len(
        LABELS
    )
    log_scores = []
    for group in groups:
        blended_cov = 0.8 * np.cov(group.T, bias=True) + 0.2 * pooled_cov
        shrunk_cov = 0.7 * blended_cov + np.diag(
            0.3 * np.diag(blended_cov) + MIN_VARIANCE
        )
        centred = features - group.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(shrunk_cov), centred
        )
        log_scores.append(
            np.log(len(group))
            - (np.linalg.slogdet(shrunk_cov).logabsdet + distances) / 2
        )
    np.testing.assert_allclose(
        scores,
        np.exp(log_scores[1] - np.logaddexp(*log_scores)),
        rtol=1e-6,
        atol=1e-300,
    )
    assert all((scores[n] > 0.7) == (n % 3 > 0) for n in range(120, 180))


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = ["a a", "", "a b a b", "?", "b", *(text for _, text in ROWS[:9])]
    per_text_statistics = np.concatenate(
        [text_statistics(pa.array([text])) for text in texts]
    )
    np.testing.assert_array_equal(text_statistics(pa.array(texts)), per_text_statistics)


def test_scores_all_edge_case_rows(spark):
    rows = ROWS + make_edge_case_rows()
    scored_rows = fit_and_score(spark, rows, LABELS).collect()
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert fit_and_score(spark, [], LABELS).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    assert {row.score for row in fit_and_score(spark, ROWS[:5], labels).collect()} == {
        score
    }


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.9
    )
