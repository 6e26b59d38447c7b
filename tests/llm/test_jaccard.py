import random
from itertools import combinations, pairwise

import pytest

from glidepath.llm import jaccard, queries
from glidepath.llm.jaccard import JaccardConfig, drop_near_duplicates, jaccard_classes
from glidepath.llm.links import connected_components
from glidepath.sources.scratch import workspace
from tests.llm.corpus import (
    to_multiset,
    find_connected_components,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    tokenize,
)
from tests.support import physical_plan, table


def mutate_text(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(1, 3)):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


CHAIN_WORDS = make_random_text(2, 400).split()
ROWS = [
    *((n, mutate_text(make_random_text(1, 150), n)) for n in range(80)),
    *((100 + n, make_random_text(1, 150)) for n in range(40)),
    *((300 - n, " ".join(CHAIN_WORDS[8 * n : 8 * n + 100])) for n in range(30)),
    *[
        (400, make_random_text(3, 14)),
        (401, " ".join(make_random_text(3, 14).split()[:12])),
        (402, " ".join(make_random_text(3, 14).split()[3:])),
    ],
    *[
        (500, "Two words"),
        (501, "two, WORDS!"),
        (502, "words two"),
        (None, "two words"),
    ],
    (600, mutate_text(make_random_text(900, 30_000), 1)),
    *make_edge_case_rows(),
]


def compute_expected_clusters(rows):
    def get_shingles(text):
        words = tokenize(text)
        return (
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
            if words
            else {text}
        )

    shingle_sets = [
        (n, get_shingles(text)) for n, (_, text) in enumerate(rows) if text is not None
    ]
    candidates = (
        (a, b, x, y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if 0.7 < len(x) / len(y) < 1.4
    )
    edges = [
        (a, b)
        for a, b, x, y in candidates
        if (overlap := len(x & y)) and overlap / len(x | y) >= 0.8
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, *cluster_info)
        for doc_id, cluster_info in zip(
            ids, find_connected_components(ids, edges), strict=True
        )
    ]


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(), JaccardConfig(block_bytes=8000)]
)
def test_clusters_and_degrees_match_brute_force(spark, similarity):
    assert to_multiset(
        jaccard_classes(make_documents(spark, ROWS), similarity)
    ) == to_multiset(compute_expected_clusters(ROWS))


@pytest.mark.parametrize(
    "similarity",
    [JaccardConfig(), JaccardConfig(block_bytes=8000), JaccardConfig(block_bytes=1)],
)
def test_deduplication_keeps_one_row_per_cluster(spark, similarity):
    docs_df = make_documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, similarity)
    expected = {
        row
        for row, (doc_id, min_id, _) in zip(
            ROWS, compute_expected_clusters(ROWS), strict=True
        )
        if doc_id == min_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_deduplication_limits_row_replication_for_large_clusters(spark, monkeypatch):
    row_counts, map_groups = [], jaccard.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    near_duplicates = [(n, f"{make_random_text(1, 150)} copy{n}") for n in range(2000)]
    dissimilar_rows = [
        (2000 + n, f"{make_random_text(1, 130)} {make_random_text(10 + n, 20)}")
        for n in range(8)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, near_duplicates + dissimilar_rows),
        JaccardConfig(block_bytes=20_000),
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [near_duplicates[0], *dissimilar_rows]
    )
    # The near-duplicates fill 100 blocks, so an all-pairs comparison would replicate each row 100 times.
    assert sum(row_counts) < 10 * len(near_duplicates)


def test_deduplication_shuffles_retained_texts_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(
        drop_near_duplicates(session.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 2


@pytest.mark.parametrize("threshold, recall", [(0.5, 0.9), (0.8, 0.9999), (0.95, 0.99)])
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    num_bands, rows_per_band = JaccardConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert (
        (1 - threshold**rows_per_band) ** num_bands
        <= 1 - recall
        < (1 - threshold**rows_per_band) ** (num_bands - 1)
    )


def test_connected_components_handles_long_chains(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1200), 200)
    edges_df = table(
        spark, "a bigint, b bigint", [*pairwise(range(200)), *pairwise(shuffled_ids)]
    )
    with workspace(spark, "test") as store:
        component_by_node = dict(connected_components(edges_df, store).collect())
    assert component_by_node == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 1200), 1000
    )


def test_empty_table(spark):
    assert jaccard_classes(make_documents(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == to_multiset(compute_expected_clusters(rows))
