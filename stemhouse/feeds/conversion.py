"""Convert workbooks and tables to delimited text in bulk."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    map_keys,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    xxhash64,
)

from stemhouse.feeds.ledger import deduplicate_file_rows
from stemhouse.feeds.reading import read_valid_files
from stemhouse.feeds.specs import read_specs
from stemhouse.operators.shape import empty_dataframe
from stemhouse.sources.delimited import (
    RECORDS_PER_FILE,
    delimited_line,
    read_delimited,
    require_export_folder,
    write_delimited,
)
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

CELL_SCHEMA = "source string, row_no int, header string, cell_text string"
# Partition columns that together identify one output file.
OUTPUT_FILE_KEYS = ("layout", "shard")
MIN_ROWS_PER_FILE = 10_000


def write_sheets_as_text(df: DataFrame, folder: str, row_count: int) -> int:
    """Write one delimited record per data row and return the maximum header count of any sheet.

    Sheets with the same set of headers share a `layout=` partition, where each file starts with a
    header line of `source`, `row_no` and those headers. Large layouts are split into shards, sized
    using the approximate `row_count`.
    """
    spark = df.sparkSession
    require_export_folder(spark, folder, prefix="layout=")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(row_count / RECORDS_PER_FILE)
    )
    rows_per_file = max(row_count / num_partitions, MIN_ROWS_PER_FILE)
    headers = sort_array(map_keys("cells"))
    df = df.withColumn("headers", headers).withColumn("layout", md5(to_json("headers")))
    num_shards = F.ceil(count("*") / rows_per_file).alias("shards")
    with Scratch(spark) as scratch:
        layouts = scratch.hold(
            df.groupBy("layout", "headers").agg(num_shards),
            width=F.max(size("headers")),
        )
        lines_df = _header_lines(layouts.rows).unionByName(
            _data_lines(df, layouts.rows)
        )
        sorted_df = lines_df.repartition(
            num_partitions, *OUTPUT_FILE_KEYS
        ).sortWithinPartitions(*OUTPUT_FILE_KEYS, "is_data")
        writer = (
            sorted_df.drop("is_data")
            .write.mode("overwrite")
            .partitionBy(*OUTPUT_FILE_KEYS)
        )
        writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).text(
            folder
        )
        return layouts.metrics["width"] or 0


def _header_lines(layouts_df: DataFrame) -> DataFrame:
    column_names = concat(lit(["source", "row_no"]), "headers")
    return layouts_df.select(
        "layout",
        explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        lit(False).alias("is_data"),
        delimited_line(column_names).alias("line"),
    )


def _data_lines(df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    cell_values = transform("headers", lambda header: col("cells")[header]["text"])
    fields = concat(array("file_path", col("row_no").cast("string")), cell_values)
    return df.join(layouts_df.drop("headers"), "layout").select(
        "layout",
        pmod(xxhash64("file_path", "row_no"), "shards").alias("shard"),
        lit(True).alias("is_data"),
        delimited_line(fields).alias("line"),
    )


def read_text_as_cells(spark: SparkSession, folder: str, max_columns: int) -> DataFrame:
    """Read converted sheets back as one row per non-empty cell, labelled with its column header."""
    if not max_columns:
        return empty_dataframe(spark, CELL_SCHEMA)
    field_names = [f"field_{position}" for position in range(max_columns)]
    schema = ", ".join(
        f"{name} string" for name in ("source", "row_no", *field_names, "layout")
    )
    cells_df = read_delimited(spark, folder, schema, header=False).select(
        "layout",
        "shard",
        "source",
        "row_no",
        posexplode(array(*field_names)).alias("at", "text"),
    )
    non_null_df = cells_df.filter(col("text").isNotNull())
    is_header_line = col("row_no") == "row_no"
    headers_df = non_null_df.filter(is_header_line & (col("shard") == 0))
    return (
        non_null_df.filter(~is_header_line)
        .join(
            headers_df.select("layout", "at", col("text").alias("header")),
            ["layout", "at"],
        )
        .select(
            "source",
            col("row_no").cast("int"),
            "header",
            col("text").alias("cell_text"),
        )
    )


def workbooks_to_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert all valid workbooks to delimited text and return the cells read back from it."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    workbooks = read_valid_files(sources, read_specs(), warehouse, "conversion")
    folder = warehouse.path("exports/workbooks")
    deduplicated_df = deduplicate_file_rows(workbooks, unanimous=False)
    max_columns = write_sheets_as_text(
        deduplicated_df, folder, workbooks.counts.rows_read
    )
    return read_text_as_cells(spark, folder, max_columns)


def delimited_round_trip(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table: str = "budget_staging",
) -> DataFrame:
    """Export a table as delimited text and read it back with the same schema."""
    sources = Sources(spark, data_dir)
    folder = Warehouse(spark, root).path(f"exports/{table}")
    write_delimited(sources[table], folder)
    return read_delimited(spark, folder, sources[table].schema)
