"""Detect license notices with an exact set-similarity join in pure Spark SQL.

Templates and overlapping text blocks are treated as token sets, both sorted by ascending corpus
frequency. A block that meets the containment threshold must share a token with the template's
prefix, so only prefix tokens are joined (prefix filtering). Length and positional filters then prune
candidates that cannot reach the threshold, and the rest are verified. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from glidepath.llm.words import split_into_word_blocks
from glidepath.sources.scratch import materialize
from glidepath.sources.tables import collect_bounded, create_local_dataframe

# Capped because template tokens are embedded in the query plan and the prefix index is broadcast.
MAX_TEMPLATE_TOKENS = 20_000

PREFIX_SCHEMA = "rank bigint, label string, verbatim boolean, wording array<bigint>, n_tokens int, needed int, remaining int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return the licenses that each document mentions or quotes, with one row per input row.

    A template matches a block that contains at least the fraction ``min_containment`` of its tokens.
    Blocks are twice as long as the longest template and overlap by half, so line breaks and comment
    markers inside a notice do not affect matching. The output columns are ``doc_id``, ``n_words``,
    ``mentions`` (the starting ``word`` position and ``label`` of each verbatim template occurrence,
    in order), ``labels`` (the sorted, distinct labels of all matching templates) and ``score`` (the
    highest containment among them).

    Documents with no match, including null or empty texts, get empty arrays and a score of 0. Texts
    are never truncated. Null ids and duplicate rows are preserved, empty input returns no rows, and
    other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must lie in (0, 1]")
    if (
        not 0
        < sum(len(template.tokens) for template in templates)
        <= MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_TOKENS} tokens"
        )
    vocabulary = sorted({token for template in templates for token in template.tokens})
    stride = max(len(template.tokens) for template in templates) + 1

    blocks = materialize(
        _filter_template_tokens(
            split_into_word_blocks(docs, stride, stride), vocabulary
        ),
        "license-blocks",
    )
    sorted_tokens = _sort_tokens_by_frequency(blocks, vocabulary, stride)
    matches = _match_templates(
        blocks,
        sorted_tokens,
        _build_prefix_index(
            docs.sparkSession, templates, sorted_tokens, min_containment
        ),
        stride,
    )
    matches_by_doc = matches.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_set("mentions"))).alias("mentions"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    return (
        blocks.filter("start = 0")
        .select("row", "doc_id", "n_words")
        .join(matches_by_doc, "row", "left")
        .select(
            "doc_id",
            "n_words",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("mentions", "labels")
            ),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def _filter_template_tokens(blocks: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace each block's words with its in-vocabulary bigrams (``tokens``) and their positions (``places``)."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def get_bigram(pos: Column) -> Column:
        return F.concat(F.get("words", pos), F.lit(" "), F.get("words", pos + 1))

    def is_in_vocabulary(pos: Column) -> Column:
        return F.get("words", pos).isin(first_words) & get_bigram(pos).isin(vocabulary)

    with_positions = blocks.withColumn(
        "places", F.filter(F.sequence(F.lit(0), F.size("words")), is_in_vocabulary)
    )
    return with_positions.withColumn("tokens", F.transform("places", get_bigram)).drop(
        "words"
    )


def _sort_tokens_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str], stride: int
) -> list[str]:
    """Sort tokens by descending corpus frequency, breaking ties by vocabulary order."""
    occurrences = blocks.select(F.inline(F.arrays_zip("places", "tokens"))).filter(
        F.col("places") < stride
    )
    counts = dict(
        collect_bounded(
            occurrences.groupBy("tokens").count(), len(vocabulary), "template tokens"
        )
    )
    return sorted(vocabulary, key=lambda token: -counts.get(token, 0))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    sorted_tokens: Sequence[str],
    min_containment: float,
) -> DataFrame:
    """Build an index with one row per prefix token of each template.

    The prefix holds the template's rarest tokens, one more than a matching block may be missing.
    Rarer tokens have higher ranks.
    """
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens, start=1)}
    rows = []
    for template in templates:
        rank_sequence = [rank_by_token[token] for token in template.tokens]
        ranks = sorted(set(rank_sequence), reverse=True)
        min_overlap = (
            len(ranks)
            if template.verbatim
            else max(1, math.ceil(round(min_containment * len(ranks), 9)))
        )
        metadata = {
            "label": template.label,
            "verbatim": template.verbatim,
            "wording": rank_sequence,
        }
        rows += (
            {
                **metadata,
                "rank": rank,
                "n_tokens": len(ranks),
                "needed": min_overlap,
                "remaining": len(ranks) - pos,
            }
            for pos, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
        )
    return create_local_dataframe(spark, rows, PREFIX_SCHEMA)


def _match_templates(
    blocks: DataFrame, sorted_tokens: Sequence[str], prefixes: DataFrame, stride: int
) -> DataFrame:
    """Return each matching (block, template) pair with its ``containment`` and ``mentions``."""
    token_order = F.split(F.lit(",".join(sorted_tokens)), ",")
    probes = (
        blocks.filter("size(tokens) > 0")
        .withColumn(
            "ranks",
            F.transform("tokens", lambda token: F.array_position(token_order, token)),
        )
        .withColumn("token_set", F.sort_array(F.array_distinct("ranks"), asc=False))
        .select(
            "row",
            "start",
            "places",
            "ranks",
            "token_set",
            F.posexplode_outer("token_set").alias("at", "rank"),
        )
    )
    length_filter = F.size("token_set") >= F.col("needed")
    positional_filter = F.least(
        F.size("token_set") - F.col("at"), "remaining"
    ) >= F.col("needed")
    overlap = F.array_intersect("token_set", "wording")
    matches = (
        probes.join(F.broadcast(prefixes), "rank").filter(
            length_filter & positional_filter
        )
        # The join emits a pair once per shared prefix token. Deduplicate by keeping the rarest token's row.
        .filter(
            (F.size(overlap) >= F.col("needed"))
            & (F.array_max(overlap) == F.col("rank"))
        )
    )
    # True if the template's tokens appear contiguously and in order, starting at the block's token n.
    exact_match_sql = (
        "slice(ranks, n + 1, size(wording)) = wording "
        "AND get(places, n + size(wording) - 1) = place + size(wording) - 1"
    )
    starts_sql = f"filter(places, (place, n) -> verbatim AND place < {stride} AND {exact_match_sql})"
    return matches.select(
        "row",
        "label",
        "verbatim",
        (F.size(overlap) / F.col("n_tokens")).alias("containment"),
        F.expr(
            f"transform({starts_sql}, place -> struct(bigint(start + place) AS word, label))"
        ).alias("mentions"),
    ).filter("NOT verbatim OR size(mentions) > 0")
