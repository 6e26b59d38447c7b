import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glidepath.llm import queries
from glidepath.llm.anchors import iter_anchored_segments
from glidepath.llm.batches import flatten_bytes
from glidepath.llm.repeats import RepeatConfig, remove_repeats
from glidepath.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
)

PASSAGE = make_random_text(1, 80)
ROWS = [
    *(
        (
            n,
            f"{make_random_text(100 + n, n)} {PASSAGE[n:]} {make_random_text(200 + n, 30)}",
        )
        for n in range(40)
    ),
    *((100 + n, make_random_text(2, 70)) for n in range(30)),
    *[
        (200, "<" + make_random_text(3, 60)[:200] + ">"),
        (201, "(" + make_random_text(3, 60)[:200] + ")"),
    ],
    *[
        (202, "<" + make_random_text(4, 60)[:199] + ">"),
        (203, "(" + make_random_text(4, 60)[:199] + ")"),
    ],
    *[
        (204, "a" * 201),
        (205, "b" * 200),
        (206, "é" * 2000 + make_random_text(5, 40)),
        (207, "na " * 30_000),
    ],
    *[
        (208, f"{make_random_text(6, 50)} between {make_random_text(6, 50)}"),
        (209, make_random_text(900, 30_000)[40_000:47_000]),
    ],
    *[
        (210, make_random_text(7, 60)),
        (211, make_random_text(7, 60)[:150]),
        (212, make_random_text(7, 60)[150:300]),
        (None, PASSAGE),
    ],
    *make_edge_case_rows(),
]

passages = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6
)


def compute_expected_deduplication(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[n : n + window_size])
        for text in texts
        for n in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray([1]) * len(text)
        for n in range(len(text) - window_size + 1):
            if window_counts[hash(text[n : n + window_size])] > 1:
                keep_mask[n : n + window_size] = bytes(window_size)
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(text, keep_mask))


@settings(max_examples=300)
@given(passages)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[n:] for text in texts for n in range(len(text))]
    expected_lengths = [
        max(
            (
                len(commonprefix([suffix, other_suffix]))
                for m, other_suffix in enumerate(suffixes)
                if m != n
            ),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex.build(*flatten_bytes(pa.array(texts)))
        .matching_statistics()
        .max(axis=0)
        .tolist()
        == expected_lengths
    )


def test_duplicate_texts_add_few_index_runs():
    single_index, duplicated_index = (
        RunLengthIndex.build(*flatten_bytes(pa.array([PASSAGE] * n))) for n in (1, 50)
    )
    assert len(duplicated_index.first_row) <= len(single_index.first_row) + 50


@settings(max_examples=300)
@given(passages, st.integers(1, 9))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    positions, anchors = [], {}
    for segments in iter_anchored_segments(
        *flatten_bytes(pa.array(texts)), 9, anchor_bytes
    ):
        for text_index, start, end, anchor, recurs in zip(*segments, strict=True):
            windows = [texts[text_index][n : n + 9] for n in range(start, end - 8)]
            assert recurs or len(set(windows)) == len(windows)
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            positions += [(text_index, n) for n in range(start, end - 8)]
    assert positions == [
        (text_index, n)
        for text_index in range(len(texts))
        for n in range(len(texts[text_index]) - 8)
    ]


@pytest.mark.parametrize(
    "repeats",
    [RepeatConfig(), RepeatConfig(shard_occurrences=4), RepeatConfig(min_bytes=9)],
)
def test_remove_repeats_matches_brute_force(spark, repeats):
    assert to_multiset(
        remove_repeats(make_documents(spark, ROWS), repeats)
    ) == to_multiset(compute_expected_deduplication(ROWS, repeats.min_bytes))


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    deduplicated_rows = compute_expected_deduplication(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in deduplicated_rows
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )
