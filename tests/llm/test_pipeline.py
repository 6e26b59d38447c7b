import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import table

GREEK_ALPHABET = "αβγδε"
BENCHMARK_ITEM = make_random_text(50, 12)

# Fake email address for testing.
EMAIL_ADDRESS = "jo.doe@mail.example.com"
ROWS = [
    *((n, make_random_text(n, 100)) for n in range(20)),
    *((20 + n, make_random_text(n, 100, GREEK_ALPHABET)) for n in range(20)),
    (40, make_random_text(1, 100)),
    (41, make_random_text(2, 100) + " more"),
    (42, f"{make_random_text(42, 40)} {BENCHMARK_ITEM}"),
    (43, f"{make_random_text(43, 40)} {EMAIL_ADDRESS}"),
    (44, "12345"),
    *make_edge_case_rows(),
]


def write_inputs(spark, data_dir, rows):
    lang = F.when(F.col("doc_id") < 20, "latin").when(F.col("doc_id") < 40, "greek")
    make_documents(spark, rows).withColumn("lang", lang).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, ROWS)
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(result.dtypes == results[0].dtypes for result in results[1:-1])

    ids_by_stage = [
        {row.doc_id for row in result.filter("doc_id < 100").collect()}
        for result in results
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{44}, {40, 41}, {42}, set(), set()]
    texts = results[-2].select("doc_id", "text").collect()
    assert [doc_id for doc_id, text in texts if (doc_id, text) not in ROWS] == [43]
    assert (
        not any(EMAIL_ADDRESS in text for _, text in texts)
        and max(to_multiset(texts).values()) == 1
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert to_multiset(results[-1].select("doc_id", "decoded_sha256")) == to_multiset(
        digests
    )
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(results[-1])


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).isEmpty()
