"""Small test corpora and pure Python reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row key words start score id node content spans shard slot bytes _working _hash token_ids replaced".split()


def make_documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) rows, plus columns whose names collide with operator columns."""
    docs_df = table(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, wordless and very long texts, null and duplicate IDs, and exact duplicates."""
    texts = [
        None,
        None,
        "",
        "",
        " \n",
        "?!",
        "Été 漢字 🙂",
        make_random_text(900, 30_000),
    ]
    duplicate_row = (first_id - 1, make_random_text(901, 60))
    null_id_rows = [
        (None, make_random_text(902, 60)),
        (None, make_random_text(903, 60)),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, make_random_text(904, 60)),
        *null_id_rows,
    ]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return (minimum ID in the connected component, degree) for each row. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return list(zip(min_ids, degrees, strict=True))
