"""Column profiling of the source tables before a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
)

from stemhouse.functions.sketches import distinct_sketch, fingerprint
from stemhouse.operators.shape import quoted, union_by_name
from stemhouse.sources.tables import Sources

LARGE_TABLES = ("movements", "daily_estimates", "budget_results")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""

    def build_profile(name: str) -> Column:
        column = quoted(name)
        approx_distinct = hll_sketch_estimate(distinct_sketch(column))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            least(approx_distinct, count(column)).alias("distinct_count"),
        )

    profiles = array(*map(build_profile, df.columns)).alias("profiles")
    hashed = df.select(*(fingerprint(quoted(name)).alias(name) for name in df.columns))
    return hashed.agg(profiles).select(inline("profiles"))


def source_column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Profile every column of the large source tables."""
    sources = Sources(spark, data_dir)
    return union_by_name(
        profile_columns(sources[table]).select(lit(table).alias("table_name"), "*")
        for table in tables
    )
