"""Tests that exact quantiles scan the input a fixed number of times, regardless of group size."""

from glidepath.operators.quantiles import exact_quantiles


def test_input_is_scanned_twice_regardless_of_cell_splits(spark):
    scan_counter = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_counter.add(1)
        yield from batches

    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "if(id % 2 = 0, 'a', NULL) AS k", "1e6 + id AS v"
    )
    quantiles_df = exact_quantiles(
        df.mapInArrow(count_scan, df.schema),
        ["k"],
        {"median": ("v", 0.5)},
        max_rows_per_cell=2,
    )
    assert dict(quantiles_df.collect()) == {"a": 1_009_999, None: 1_010_000}
    assert scan_counter.value == 2
