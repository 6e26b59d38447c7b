import sys
from itertools import batched

from glidepath.llm.words import split_words, word_count, extract_words
from tests.llm.corpus import to_multiset, make_documents, make_edge_case_rows, tokenize

SURROGATES = range(0xD800, 0xE000)


def test_spark_and_python_tokenize_identically(spark):
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    )
    rows = [
        *enumerate(f"X{'X'.join(batch)}X" for batch in batched(characters, 20_000)),
        *make_edge_case_rows(),
    ]
    actual_df = make_documents(spark, rows).select(
        "doc_id", extract_words("text"), word_count("text")
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, tokenize(text), len(tokenize(text))) for doc_id, text in rows
    )
    assert all(split_words(text or "") == tokenize(text) for _, text in rows)
