"""Helpers for conforming DataFrames to a target schema."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stemhouse.functions.dates import timestamp_ntz_literal


def quoted(name: str) -> str:
    """Backtick-quote a column name. Workbook headers can contain spaces, dots and other symbols."""
    return "`" + name.replace("`", "``") + "`"


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast and reorder columns by name, dropping extra ones and filling missing ones with null."""
    target_dtypes = [
        (field.name, field.dataType.simpleString()) for field in as_schema(schema)
    ]
    if rows.dtypes == target_dtypes:
        return rows
    source_columns = {name.lower(): quoted(name) for name in rows.columns}
    casts = (
        f"CAST({source_columns.get(name.lower(), 'NULL')} AS {data_type}) AS {quoted(name)}"
        for name, data_type in target_dtypes
    )
    return rows.selectExpr(*casts)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def drop_columns_like(rows: DataFrame, *substrings: str) -> DataFrame:
    """Drop every column whose name contains any of the substrings."""
    return rows.drop(
        *(name for name in rows.columns if any(sub in name for sub in substrings))
    )


def with_constants(rows: DataFrame, **values: str | float | date | None) -> DataFrame:
    """Set columns to literals, such as an audit timestamp. Datetimes become TIMESTAMP_NTZ."""
    return rows.withColumns(
        {
            name: (
                timestamp_ntz_literal(value)
                if isinstance(value, datetime)
                else lit(value)
            )
            for name, value in values.items()
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
