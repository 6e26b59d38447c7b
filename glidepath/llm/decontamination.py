"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join in plain Spark SQL.

Each window of a benchmark item is a set of positional shingles. Any document span that meets the
containment threshold must contain at least one of the window's rarest shingles, known as its *prefix*.
Only prefix shingles are joined to the documents, so that very common phrases do not generate
candidates. Candidates that pass the length and position filters are then verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.llm.rows import row_key, unused_column_name
from glidepath.llm.words import split_into_word_blocks, word_count, extract_words
from glidepath.operators.joins import lookup_join
from glidepath.sources.scratch import materialize, workspace

BLOCK_WORDS = 256

# Estimated overhead per word or item id in a broadcast row, on top of its characters.
BYTES_PER_STRING = 24


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching document spans against benchmark windows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A span of the same length matches if it has at least the fraction ``min_containment`` of the window's
    shingles at the same offsets; 1 requires an exact match. Windows are broadcast up to
    ``max_broadcast_bytes``; above that, the document shingles are shuffled instead, with the same result.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    max_broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word at least, and containment must lie in (0, 1]"
            )


def benchmark_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure the overlap of each row of ``docs_df`` with ``benchmark_df`` (``item_id``, ``text``).

    Returns the columns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``items``
    (distinct ids of the matched items, as sorted strings), ``spans`` (the ``start`` and ``end``
    word offsets of each match) and ``contaminated``.

    Null and empty texts have no words: such documents are clean, and such items produce no windows.
    Items with a null id still match but are omitted from ``items``. Duplicate documents each get an
    output row, duplicate items count once, and texts are never truncated. If the benchmark is empty,
    every document is clean. Other columns in either input are ignored.
    """
    word_counts_df = docs_df.select(
        row_key().alias("row"), "doc_id", word_count("text").alias("n_words")
    )
    spans, items = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")
    )
    overlap_df = word_counts_df.join(
        _find_occurrences(docs_df, benchmark_df, config), "row", "left"
    ).select("doc_id", "n_words", items, spans)
    return overlap_df.select(
        "doc_id",
        "n_words",
        _count_covered_words("spans").alias("n_hit"),
        "items",
        "spans",
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` would flag as contaminated, preserving all columns."""
    join_key = unused_column_name(docs_df)
    contaminated_df = _find_occurrences(docs_df, benchmark_df, config).select(
        F.col("row").alias(join_key)
    )
    return (
        docs_df.withColumn(join_key, row_key())
        .join(contaminated_df, join_key, "left_anti")
        .drop(join_key)
    )


def _find_occurrences(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the matched ``spans`` and ``items`` for each distinct ``row`` key with at least one match."""
    with workspace(docs_df.sparkSession, "decontamination") as store:
        windows_df = store(_build_benchmark_windows(benchmark_df, config))
        strings = F.concat("window", "items")
        size_estimate = F.sum(
            F.octet_length(F.array_join(strings, ""))
            + BYTES_PER_STRING * F.size(strings)
        )
        widths, total_bytes = windows_df.agg(
            F.collect_set("width"), F.coalesce(size_estimate, F.lit(0))
        ).first()
        use_broadcast = total_bytes <= config.max_broadcast_bytes

        blocks_df = split_into_word_blocks(
            docs_df, BLOCK_WORDS, config.window_words - 1
        ).select("row", "start", "words")
        blocks_by_width_df = blocks_df.withColumn(
            "width", F.explode(F.lit(widths).cast("array<int>"))
        )
        doc_shingles_df = _explode_shingles(blocks_by_width_df, "words", "at", config)
        window_shingles_df = _explode_shingles(windows_df, "window", "offset", config)

        def join_on_shingle(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return (
                df.join(F.broadcast(lookup_df), "shingle")
                if use_broadcast
                else lookup_join(df, lookup_df, ["shingle"])
            )

        corpus_shingles_df = doc_shingles_df.filter(F.col("at") < BLOCK_WORDS).select(
            "shingle"
        )
        frequencies_df = (
            join_on_shingle(
                corpus_shingles_df, window_shingles_df.select("shingle").distinct()
            )
            .groupBy("shingle")
            .count()
        )
        prefixes_df = store(
            _select_prefix_shingles(window_shingles_df, store(frequencies_df))
        )

        candidates_df = join_on_shingle(
            (
                doc_shingles_df.drop("width")
                if use_broadcast
                else doc_shingles_df.drop("width", "words")
            ),
            prefixes_df,
        )
        if not use_broadcast:
            candidates_df = candidates_df.join(
                blocks_df.dropDuplicates(["row", "start"]), ["row", "start"]
            )
        return materialize(_verify_candidates(candidates_df), "benchmark-occurrences")


def _build_benchmark_windows(
    benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each distinct ``window`` with its ``items``, shingle ``width``, and total and ``needed`` shingle counts."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), extract_words("text").alias("words")
    ).filter("size(words) > 0")
    last_start = F.greatest(F.size("words") - config.window_words, F.lit(0))
    width = F.least(F.size("window"), F.lit(config.shingle_words))
    shingle_count = F.size("window") - width + 1
    min_matches = F.greatest(
        F.ceil(F.round(shingle_count * config.min_containment, 9)), F.lit(1)
    )
    return (
        items_df.withColumn("at", F.explode(F.sequence(F.lit(0), last_start)))
        .groupBy(F.slice("words", F.col("at") + 1, config.window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumns({"width": width, "shingles": shingle_count, "needed": min_matches})
    )


def _explode_shingles(
    df: DataFrame, words_col: str, pos_col: str, config: OverlapConfig
) -> DataFrame:
    """Explode ``words_col`` into shingles of ``width`` words, with the offset in ``pos_col`` and hash in ``shingle``."""
    last_start = F.size(words_col) - F.col("width")
    word_exprs = (
        F.when(F.col("width") > n, F.get(words_col, F.col(pos_col) + n))
        for n in range(config.shingle_words)
    )
    positions = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    return df.withColumn(pos_col, F.explode(positions)).withColumn(
        "shingle", F.xxhash64(*word_exprs)
    )


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles: one more than the number of mismatches allowed."""
    rank_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked_df = lookup_join(
        shingles_df, frequencies_df, ["shingle"], "left"
    ).withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter("rank <= shingles - needed + 1").drop("count", "rank")


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Align each window to the document at its prefix shingle, check containment and aggregate matches by ``row``."""
    start_in_block = F.col("at") - F.col("offset")
    length = F.size("window")
    in_bounds = start_in_block.between(0, BLOCK_WORDS - 1) & (
        start_in_block + length <= F.size("words")
    )
    start = F.col("start") + start_in_block
    aligned_df = candidates_df.filter(in_bounds).withColumns(
        {
            "seen": F.slice("words", start_in_block + 1, length),
            "span": F.struct(start.alias("start"), (start + length).alias("end")),
        }
    )
    match_count_sql = "size(filter(sequence(1, shingles), n -> slice(seen, n, width) = slice(window, n, width)))"
    is_match = F.expr(f"seen = window OR {match_count_sql} >= needed")
    # Evaluate is_match inside the aggregates: as a filter it would be pushed into the join and disable its codegen.
    return (
        aligned_df.groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.when(is_match, F.col("span")))).alias("spans"),
            F.sort_array(
                F.array_distinct(
                    F.flatten(F.collect_set(F.when(is_match, F.col("items"))))
                )
            ).alias("items"),
        )
        .filter("size(spans) > 0")
    )


def _count_covered_words(spans_col: str) -> Column:
    """Count the words covered by the union of the spans, which must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        added_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + added_words).alias("words"), end.alias("end"))

    return F.aggregate(spans_col, F.expr("struct(0L AS words, 0 AS end)"), merge_span)[
        "words"
    ]
