import hashlib
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from glidepath.llm import queries
from glidepath.llm.bpe import decode, decode_tokens, encode, encode_texts
from glidepath.llm.inputs import default_vocabulary
from glidepath.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
)

FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "\n",
    "'s",
    "'",
    "0",
    "00",
    "=",
    "-",
    "é",
    "漢",
    "🙂",
    "\x1c",
    " ",
]
texts = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.sampled_from(FRAGMENTS).map(lambda fragment: fragment * 37)
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def sequential(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=200)
@given(st.lists(texts, max_size=5), st.sampled_from([1, 2, 3, 7, 256]))
def test_encode_matches_tiktoken_for_any_leaf_size(
    vocabulary, sequential, batch, leaf_bytes
):
    token_ids = encode(vocabulary, pa.array(batch, pa.string()), leaf_bytes)
    assert token_ids.to_pylist() == [sequential(text) for text in batch]
    assert decode(vocabulary, token_ids).to_pylist() == [
        text.encode() for text in batch
    ]


def test_encode_matches_tiktoken_for_long_pretokens(vocabulary, sequential):
    batch = [
        "a" * 20_001,
        "x" + "=" * 9_999,
        " " * 5_000 + "end",
        make_random_text(1, 4_000).replace(" ", ""),
        "<|endoftext|>",
    ]
    assert encode(vocabulary, pa.array(batch)).to_pylist() == [
        sequential(text) for text in batch
    ]


def test_encode_matches_tiktoken_for_all_assigned_unicode_characters(
    vocabulary, sequential
):
    characters = (
        chr(n)
        for n in range(sys.maxunicode)
        if unicodedata.category(chr(n)) not in ("Cn", "Co", "Cs")
    )
    text = "".join(f"{character}'s  {character}" for character in characters)
    assert encode(
        vocabulary, pa.array([text])
    ).flatten().to_numpy().tolist() == sequential(text)


def test_edge_case_rows_round_trip(spark, vocabulary, sequential):
    docs_df = make_documents(spark, make_edge_case_rows())
    result_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    expected = [
        (doc_id, sequential(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert result_df.columns == [*docs_df.columns, "decoded"]
    assert to_multiset(
        result_df.select("doc_id", "token_ids", "decoded")
    ) == to_multiset(expected)
    assert encode_texts(make_documents(spark, []), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(vocabulary):
    token_ids = pa.array(
        [None, [], [64, None], [64, -1], [10**6], [64]], pa.list_(pa.int32())
    )
    assert decode(vocabulary, token_ids).to_pylist() == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="lower rank"):
        Vocabulary({bytes([n]): n for n in range(256)} | {b"abc": 256})


def test_query_matches_tiktoken(spark, sample_dir, sequential):
    def compute_digests(doc_id, text):
        token_ids = sequential(text)
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, token_ids)), text)
            ),
        )

    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        compute_digests(*row) for row in rows
    )
