import zlib
from itertools import combinations

import numpy as np
import pytest

from glidepath.llm import queries
from glidepath.llm.language import (
    codewords,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
)
from tests.support import table

# Synthetic languages that differ only in their alphabets.
ALPHABETS = {
    "l0": "abcdef",
    "l1": "cdefgh",
    "l2": "efghij",
    "l3": "ijkéèü",
    "l4": "αβγδε",
    "l5": "абвгд",
    "l6": "漢字文語",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(40)
    ]
    edge_case_rows = [(None, "l0"), ("123", "numbers"), ("abc", None), rows[0], rows[0]]
    return fit_languages(
        table(spark, LABELLED_SCHEMA, rows + edge_case_rows), sample_per_language=20
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, make_random_text(100 + m, 15, ALPHABETS[f"l{n}"]).title())
        for n in range(len(ALPHABETS))
        for m in range(10)
    ]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert model.languages == tuple(ALPHABETS)
    assert all(
        row.lang_pred == f"l{row.doc_id}" and row.score > 0.9 and not row.ambiguous
        for row in predictions
    )


def test_scores_full_text_and_flags_low_confidence_as_ambiguous(spark, model):
    rows = [
        (
            0,
            make_random_text(1, 3000, ALPHABETS["l0"])
            + " "
            + make_random_text(2, 20_000, ALPHABETS["l4"]),
        ),
        (1, "zzz"),
    ]
    long_doc, unknown_doc = (
        identify_languages(make_documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (long_doc.lang_pred, long_doc.ambiguous, unknown_doc.ambiguous) == (
        "l4",
        False,
        True,
    )
    assert [
        row.doc_id
        for row in drop_unidentified(make_documents(spark, rows), model).collect()
    ] == [0]


@pytest.mark.parametrize("count", [2, 4, 6, 7, 40])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(count):
    code_matrix = codewords(count)
    assert min((a != b).mean() for a, b in combinations(code_matrix, 2)) > 0.3
    assert (np.abs(code_matrix.sum(axis=0)) < count).all()


def test_decoding_corrects_bit_errors(model):
    bit_scores = 5.0 * model.codewords
    bit_scores[:, :4] *= -1
    assert model.decode(bit_scores).argmax(axis=1).tolist() == list(
        range(len(ALPHABETS))
    )


def test_edge_case_rows(spark, model):
    docs_df = make_documents(spark, make_edge_case_rows())
    result_df = identify_languages(docs_df, model)
    assert to_multiset(
        result_df.drop("lang_pred", "score", "ambiguous")
    ) == to_multiset(docs_df.drop("score"))
    for row in result_df.collect():
        has_letters = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in ALPHABETS and 0 < row.score <= 1
            if has_letters
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert identify_languages(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labelled, predicted", [([], ("und", 0.0)), ([("abc", "only")], ("only", 1.0))]
)
def test_model_with_fewer_than_two_languages(spark, labelled, predicted):
    model = fit_languages(table(spark, LABELLED_SCHEMA, labelled))
    docs_df = make_documents(spark, [(1, "words"), (2, "?")])
    assert to_multiset(
        identify_languages(docs_df, model).select("lang_pred", "score")
    ) == to_multiset([predicted, ("und", 0.0)])
    assert [row.doc_id for row in drop_unidentified(docs_df, model).collect()] == [1]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
