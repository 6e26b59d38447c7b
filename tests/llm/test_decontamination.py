import math
from collections import defaultdict

import pytest

from glidepath.llm import queries, queries_sql
from glidepath.llm.decontamination import (
    BLOCK_WORDS,
    OverlapConfig,
    benchmark_overlap,
    drop_contaminated,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    run_corpus_sql,
    tokenize,
)
from tests.support import assert_same_rows, table

LONG_ITEM = make_random_text(1, 30)
ITEMS = [
    (10, LONG_ITEM),
    (10, LONG_ITEM),
    (9, " ".join(LONG_ITEM.split()[5:17])),
    (2, "Été à Paris"),
    (3, "lonely"),
    (4, "two words"),
    (5, "la " * 12),
    (None, make_random_text(2, 10)),
    (6, None),
    (7, "..."),
]
ROWS = [
    (1, f"{make_random_text(3, 20)} {LONG_ITEM.upper()}!"),
    (2, " ".join(LONG_ITEM.split()[:9])),
    (3, ",\n".join(LONG_ITEM.split()[20:])),
    (4, "Été à PARIS, été à Paris; lonely two words two"),
    (5, "la " * 600),
    (6, make_random_text(2, 10)),
    (7, " ".join(reversed(LONG_ITEM.split()))),
    (8, " ".join([*LONG_ITEM.split()[:9], "changed"])),
    (None, LONG_ITEM),
    (9, LONG_ITEM),
    (9, LONG_ITEM),
    (9, "clean"),
    *(
        (100 + n, f"{make_random_text(n, BLOCK_WORDS - n)} {make_random_text(2, 10)}")
        for n in range(11)
    ),
    *make_edge_case_rows(),
]


def compute_expected_overlap(rows, items, min_containment):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[tuple(words[start : start + 10])] |= {str(item_id)} - {
                "None"
            }
    for doc_id, text in rows:
        words, spans, matched_ids = tuple(tokenize(text)), set(), set()
        for window, item_ids in item_ids_by_window.items():
            if not set(window) & set(words):
                continue
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                num_matches = sum(
                    words[start + n : start + n + ngram_size]
                    == window[n : n + ngram_size]
                    for n in offsets
                )
                if num_matches >= math.ceil(min_containment * len(offsets)):
                    spans.add((start, start + len(window)))
                    matched_ids |= item_ids
        matched_positions = {position for span in spans for position in range(*span)}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), sorted(
            spans
        ), bool(matched_positions)


def create_benchmark_df(spark, items):
    return table(
        spark,
        "item_id bigint, text string, window string",
        [(*item, "clash") for item in items],
    )


@pytest.mark.parametrize(
    "matching",
    [
        OverlapConfig(),
        OverlapConfig(min_containment=0.6),
        OverlapConfig(max_broadcast_bytes=0),
    ],
)
def test_overlap_matches_brute_force(spark, matching):
    result_df = benchmark_overlap(
        make_documents(spark, ROWS), create_benchmark_df(spark, ITEMS), matching
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_overlap(ROWS, ITEMS, matching.min_containment)
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = make_documents(spark, ROWS)
    result_df = drop_contaminated(docs_df, create_benchmark_df(spark, ITEMS))
    expected = [
        row
        for row, overlap in zip(
            ROWS, compute_expected_overlap(ROWS, ITEMS, 1), strict=True
        )
        if not overlap[-1]
    ]
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_tables(spark):
    assert benchmark_overlap(
        make_documents(spark, []), create_benchmark_df(spark, ITEMS)
    ).isEmpty()
    assert to_multiset(
        benchmark_overlap(make_documents(spark, ROWS), create_benchmark_df(spark, []))
    ) == to_multiset(compute_expected_overlap(ROWS, [], 1))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
