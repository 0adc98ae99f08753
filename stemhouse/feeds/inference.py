"""Infer a feed's schema from its workbooks when its spec declares no fields."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, when
from pyspark.sql.types import DataType, StructField, StructType

from stemhouse.feeds.reading import read_valid_files
from stemhouse.feeds.specs import RESERVED_NAMES, FeedSpec, Field, read_specs
from stemhouse.functions.parsing import parse_integer
from stemhouse.session import run_concurrently
from stemhouse.sources.tables import Sources
from stemhouse.sources.workbooks import ParsedWorkbooks
from stemhouse.storage.locations import Location
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

CELL_KINDS = ("date", "number", "boolean", "text")
# The worksheet column limit. A feed with more distinct headers cannot be a single table.
MAX_COLUMNS = 16_384


def profile_headers(workbooks: ParsedWorkbooks) -> DataFrame:
    """Return the file count, cell counts by kind and inferred type for each feed and header."""
    cells_df = workbooks.records.select(
        "feed", "row_no", explode("cells").alias("header", "cell")
    )
    kind = col("cell.kind")
    kind_counts = {name: count_if(kind == name) for name in CELL_KINDS}
    non_null_count = F.count(kind)
    integer_count = F.count(when(kind == "number", parse_integer(col("cell.text"))))
    column_type = (
        when(non_null_count == 0, "string")
        .when(non_null_count == kind_counts["boolean"], "boolean")
        .when(non_null_count == kind_counts["date"], "date")
        .when(non_null_count == integer_count, "bigint")
        .when(non_null_count == kind_counts["number"], "double")
        .otherwise("string")
    )
    return cells_df.groupBy("feed", "header").agg(
        count_if(col("row_no").isNull()).alias("files"),
        *(
            cell_count.alias(f"{name}_cells")
            for name, cell_count in kind_counts.items()
        ),
        column_type.alias("column_type"),
    )


def inferred_fields(profile_df: DataFrame, feed: str) -> tuple[Field, ...]:
    """Return one field per header in the feed, named after that header.

    Column names are case-insensitive, so a header that collides with a reserved or earlier name
    gets a numeric suffix.
    """
    columns_df = profile_df.filter(col("feed") == feed).select("header", "column_type")
    headers = sorted(columns_df.take(MAX_COLUMNS + 1))
    if len(headers) > MAX_COLUMNS:
        raise ValueError(f"feed {feed} has more than {MAX_COLUMNS} distinct headers")

    fields = []
    used_names = {*RESERVED_NAMES, "projected_date"}
    for header, column_type in headers:
        candidates = (f"{header}_{n}" if n > 1 else header for n in count(1))
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        fields.append(Field(header, name, column_type))
    return tuple(fields)


def get_or_infer_fields(
    spec: FeedSpec, warehouse: Warehouse, workbooks: ParsedWorkbooks | None = None
) -> tuple[Field, ...]:
    """Return the declared fields, or those inferred from the first non-empty batch of `workbooks`.

    Inferred fields are persisted in the warehouse to prevent schema drift between loads.
    """
    if spec.fields:
        return spec.fields
    schema_file = Location(
        warehouse.spark, warehouse.path(f"inferred_fields/{spec.target}.json")
    )
    if not schema_file.exists():
        if workbooks is None or not workbooks.counts.rows_read:
            return ()
        fields = inferred_fields(profile_headers(workbooks), spec.name)
        schema_file.write_text(
            json.dumps([asdict(field) for field in fields], indent=2)
        )
    return tuple(Field(**field) for field in json.loads(schema_file.read_text()))


def build_schema(fields: Sequence[Field]) -> StructType:
    return StructType(
        [StructField(field.name, DataType.fromDDL(field.type)) for field in fields]
    )


def infer_feed_schemas(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer feed schemas from all workbooks, create empty tables and return the header profile."""
    sources = Sources(spark, data_dir)
    specs = read_specs()
    warehouse = Warehouse(spark, root)
    workbooks = read_valid_files(sources, specs, warehouse, "inference")
    profile_df = Scratch.for_session(spark).hold(profile_headers(workbooks)).rows

    def create_table(spec: FeedSpec) -> None:
        if fields := inferred_fields(profile_df, spec.name):
            warehouse.table(f"inferred/{spec.target}", build_schema(fields)).create()

    run_concurrently(spark, create_table, specs)
    return profile_df
