"""Word tokenization as Spark expressions.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.llm.rows import row_key

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Equivalent pattern for Spark. Java checks explicit ranges one by one, which is 10x slower than these named classes.
JAVA_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def split_words(text: str) -> list[str]:
    """Split a Python string, such as a template or a phrase, into words."""
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def extract_words(text_col: str) -> Column:
    """Extract the words from a text column. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(JAVA_WORD_PATTERN), 0)


def word_count(text_col: str) -> Column:
    return F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(JAVA_WORD_PATTERN)
    ).cast("long")


def split_into_word_blocks(docs_df: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split each document into one or more blocks of up to ``stride + overlap`` words, ``stride`` words apart.

    ``start`` is the index of a block's first word in its document. Any ``overlap + 1`` consecutive
    words fit in the block whose stride contains the first of them, so downstream steps never need the full text.
    """
    tokenized_df = docs_df.select(
        row_key().alias("row"), "doc_id", extract_words("text").alias("words")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    return tokenized_df.withColumn("start", F.explode(starts)).select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "start",
        F.slice("words", F.col("start") + 1, stride + overlap).alias("words"),
    )
