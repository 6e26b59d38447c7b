"""Categorical and target encodings. Fitted state is kept in DataFrames, so it scales to any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.columns import all_not_null
from glidepath.operators.joins import join_dimension, lookup_join
from glidepath.operators.ordered import number_rows
from glidepath.sources.scratch import materialize

# Categories are sliced by a prefix of this length when assigning indices.
CATEGORY_PREFIX_LENGTH = 4


class CategoryVocabulary:
    """The distinct values of the given string columns per key, indexed in code-point order."""

    def __init__(self, df: DataFrame, keys: Sequence[str], columns: Sequence[str]):
        self.keys = list(keys)
        unpivoted = (
            df.select(*keys, *columns)
            .distinct()
            .unpivot(self.keys, list(columns), "_column", "_category")
        )
        categories = unpivoted.filter(all_not_null("_category")).distinct()
        prefix = F.substring("_category", 1, CATEGORY_PREFIX_LENGTH)
        numbered = number_rows(
            categories, [*keys, "_column"], ["_category"], [prefix], "_number"
        )
        self._numbered = materialize(numbered, "categories")

    def add_slot(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the zero-based index of each row's value in its key's vocabulary, or null if unseen."""
        indices = self._numbered.filter(F.col("_column") == column).select(
            *self.keys,
            F.col("_category").alias(column),
            F.expr("int(_number - 1)").alias(output_col),
        )
        return join_dimension(df, indices, [*self.keys, column])

    def add_width(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the number of categories for each row's key."""
        grouped = self._numbered.filter(F.col("_column") == column).groupBy(*self.keys)
        category_counts = grouped.agg(F.expr("int(count(*))").alias(output_col))
        if not self.keys:
            return df.withColumn(output_col, category_counts.scalar())
        return join_dimension(df, category_counts, self.keys).fillna({output_col: 0})


def add_group_mean(
    df: DataFrame,
    train_df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Target-encode each row with the mean of ``target_col`` over the training rows in its group.

    Groups that are unseen in training or have a null group column fall back to the key's overall mean.
    """
    sums = train_df.filter(all_not_null(target_col)).groupBy(*keys, *group_cols)
    sums = materialize(
        sums.agg(F.sum(target_col).alias("_sum"), F.expr("count(*) AS _rows")),
        "group-sums",
    )
    group_means = sums.select(*keys, *group_cols, F.expr("_sum / _rows AS _own"))
    overall_means = sums.groupBy(*keys).agg(
        F.expr("sum(_sum) / sum(_rows) AS _overall")
    )
    joined = join_dimension(
        lookup_join(df, group_means, [*keys, *group_cols], "left"), overall_means, keys
    )
    return joined.select(*df.columns, F.coalesce("_own", "_overall").alias(output_col))
