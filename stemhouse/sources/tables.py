"""The source tables of the warehouse, and their declared schemas."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stemhouse.operators.shape import conform_to_schema
from stemhouse.sources.database import Database
from stemhouse.storage.locations import Location

BUDGET_LINE_SCHEMA = (
    "iso_year int, iso_week int, month_id int, farm string, product string, stems bigint, "
    "amount decimal(18,2), remark string"
)

SCHEMAS = {
    "movements": (
        "movement_id bigint, movement_type_id string, movement_kind string, work_date date, "
        "system_ts timestamp_ntz, postharvest_id bigint, block_id bigint, farm_id bigint, "
        "variety_id bigint, grade_id bigint, cut_type string, brand string, stems bigint, "
        "arrived_ts timestamp_ntz"
    ),
    "daily_estimates": (
        "production_date date, estimate bigint, estimate_1 bigint, estimate_2 bigint, "
        "projection bigint, grade_id bigint, variety_id bigint, farm_id bigint, "
        "domestic_pct decimal(9,4)"
    ),
    "budget_staging": f"{BUDGET_LINE_SCHEMA}, projected_date date, origin string, run_date date",
    "budget_results": f"{BUDGET_LINE_SCHEMA}, projected_date string",
    "farms": "farm_id bigint, farm_name string, company_id bigint",
    "geography": "geo_id bigint, block_id bigint, farm_id bigint",
    "varieties": (
        "variety_id bigint, variety string, product_id bigint, color_id bigint, "
        "color_group_id bigint, active boolean, breeder_tax_id string, tinted boolean, "
        "owner_name string, owner_date date"
    ),
    "products": "product_id bigint, product string, product_es string, master_id bigint",
    "product_masters": (
        "master_id bigint, master string, master_es string, master_botanical string, "
        "product_type_id bigint"
    ),
    "code_lists": "list_name string, entry_id bigint, entry_text string",
    "week_calendar": (
        "calendar_date date, calendar_type string, week_start date, week_mid date, "
        "week_end date, iso_year int, month_id int, iso_week int"
    ),
    "drop_files": (
        "delivery_id bigint, file_path string, modified_ts timestamp_ntz, file_bytes binary"
    ),
}

# Partition columns for reading large tables from a database in parallel.
SPLIT_COLUMNS = {
    "movements": "movement_id",
    "daily_estimates": "production_date",
    "budget_staging": "iso_week",
    "budget_results": "iso_week",
    "farms": "farm_id",
    "geography": "geo_id",
    "varieties": "variety_id",
    "drop_files": "delivery_id",
}


class Sources:
    """Source tables read from `<folder>/<name>.parquet`, each a single file or a directory.

    Override a table with a keyword argument, either a DataFrame or a database that has a table of
    that name: `Sources(spark, folder, farms=spark.table("farms"), movements=database)`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame | Database
    ):
        if unknown := set(overrides) - set(SCHEMAS):
            raise ValueError(f"unknown source tables: {sorted(unknown)}")
        self.spark = spark
        self.folder = str(folder)
        self._given = overrides
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its files are listed once, so all steps of a run see the same rows."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def reopened(self) -> "Sources":
        """Return a copy with fresh file listings, for the next micro-batch of a stream."""
        return Sources(self.spark, self.folder, **self._given)

    def code_list(self, name: str, key: str | None = None) -> DataFrame:
        """Return a lookup from `code_lists` with columns `key` (default `<name>_id`) and `name`."""
        entries_df = self["code_lists"].filter(col("list_name") == name)
        return entries_df.select(
            col("entry_id").alias(key or f"{name}_id"), col("entry_text").alias(name)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of the table's files in the source folder."""
        return Location(self.spark, self._path(name)).size()

    def _open(self, name: str) -> DataFrame:
        override = self._given.get(name)
        if override is None:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        if isinstance(override, Database):
            ntz_database = replace(
                override, options={**override.options, "preferTimestampNTZ": "true"}
            )
            return conform_to_schema(
                ntz_database.scan(name, split_on=SPLIT_COLUMNS.get(name)), SCHEMAS[name]
            )
        return override

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
