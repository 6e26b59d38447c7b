import random
from itertools import pairwise

import pytest

from glidepath.llm import queries, queries_sql
from glidepath.llm.license_templates import (
    LICENSE_NOTICES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from glidepath.llm.licenses import scan_licenses
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    run_corpus_sql,
    tokenize,
)
from tests.support import assert_same_rows


def make_corrupted_notice(seed):
    """Return a synthetic text containing a license notice with randomly replaced words."""
    rng = random.Random(seed)
    words = (
        word if rng.random() > 0.1 else "x"
        for word in rng.choice(LICENSE_NOTICES).text.split()
    )
    return f"{make_random_text(seed, rng.randrange(80))} {'\n# '.join(words)} {make_random_text(-seed, 5)}"


ROWS = [
    (1, "MIT License, mit-license and the Apache license; GNU General Public\nLicense"),
    (2, "general public x public license, submit license, license MIT"),
    (3, "Licensed under CC BY-NC 4.0. All rights reserved."),
    (4, "MIT License " * 100),
    (None, "Apache License"),
    (5, "MIT License"),
    (5, "MIT License"),
    *((10 + n, f"{make_random_text(n, n)} General Public License") for n in range(70)),
    *((100 + n, make_corrupted_notice(n)) for n in range(150)),
    *make_edge_case_rows(),
]


def compute_expected_licenses(rows, min_containment):
    stride = max(len(tokenize(template.text)) for template in LICENSE_TEMPLATES)
    for doc_id, text in rows:
        words, mentions, scores = tokenize(text), [], []
        blocks = [
            set(pairwise(words[start : start + 2 * stride]))
            for start in range(0, len(words), stride)
        ]
        for template in LICENSE_TEMPLATES:
            template_words = tokenize(template.text)
            if template.verbatim:
                positions = [
                    n
                    for n in range(len(words))
                    if words[n : n + len(template_words)] == template_words
                ]
                mentions += [(position, template.label) for position in positions]
                best_score = float(bool(positions))
            else:
                bigrams = set(pairwise(template_words))
                best_score = max(
                    (len(bigrams & block) / len(bigrams) for block in blocks), default=0
                )
            scores += [(best_score, template.label)] * (best_score >= min_containment)
        yield doc_id, len(words), sorted(mentions), sorted(
            {label for _, label in scores}
        ), max(scores, default=[0.0])[0]


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(spark, containment):
    assert to_multiset(
        scan_licenses(make_documents(spark, ROWS), min_containment=containment)
    ) == to_multiset(compute_expected_licenses(ROWS, containment))


def test_handles_empty_table_and_rejects_single_word_template(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        LicenseTemplate("mit", "MIT")


def test_query_matches_reference_sql_mentions_and_adds_labels(spark, sample_dir):
    result_df = queries.license_findings(spark, sample_dir)
    assert_same_rows(
        result_df.drop("labels", "score"),
        run_corpus_sql(sample_dir, queries_sql.LICENSE_MENTIONS),
    )
    rows = result_df.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows)
