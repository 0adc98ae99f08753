"""Schemas and partition layouts of the warehouse tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stemhouse.sources.tables import BUDGET_LINE_SCHEMA, SCHEMAS
from stemhouse.storage import layouts
from stemhouse.storage.dimension import Dimension
from stemhouse.storage.insert_only import InsertOnlyTable
from stemhouse.storage.layouts import SINGLE_PARTITION, Grain, PartitionLayout
from stemhouse.storage.locations import Location
from stemhouse.storage.scratch import Scratch
from stemhouse.storage.table import Table

GRAIN_SETTING = "spark.stemhouse.grain"

FACT_PRODUCTION_SCHEMA = (
    "date_key int, hour int, movement_type_id string, stems bigint, movement_kind string, "
    "grade_id bigint, postharvest_id bigint, variety_id bigint, company_id bigint, geo_id bigint, "
    "cut_type_id bigint, brand_id bigint, run_ts timestamp_ntz, system_hour timestamp_ntz"
)
FACT_ESTIMATE_SCHEMA = (
    "status int, estimate bigint, estimate_1 bigint, estimate_2 bigint, date_key int, "
    "grade_id bigint, variety_id bigint, grade_pct double, domestic_pct double, "
    "company_id bigint, geo_id bigint, run_ts timestamp_ntz"
)
FACT_PROJECTION_SCHEMA = (
    "date_key int, stems bigint, grade_id bigint, variety_id bigint, domestic_pct double, "
    "company_id bigint, geo_id bigint, run_ts timestamp_ntz"
)
FACT_BUDGET_SCHEMA = f"{BUDGET_LINE_SCHEMA}, projected_date timestamp_ntz, origin string, run_ts timestamp_ntz"
DIM_PRODUCT_SCHEMA = (
    "master_id bigint, master string, master_es string, master_botanical string, "
    "product_type_id bigint, product_type string, product_id bigint, product string, "
    "product_code string, product_es string, product_botanical string, variety_id bigint, "
    "variety string, color_id bigint, color string, color_group_id bigint, color_group string, "
    "active int, breeder_tax_id string, tinted int, owner_name string, owner_date date, "
    "product_group string, color_class string"
)


class Warehouse:
    """A warehouse with one directory per table under `root`; session-scoped if `root` is omitted.

    A new table's partition granularity comes from, in order of precedence: the Spark config
    `spark.stemhouse.grain.<table>`, `grain`, then `spark.stemhouse.grain`. The default is monthly.
    Existing tables keep their partition layout.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, grain: Grain | None = None
    ):
        self.spark = spark
        self.root = str(root or Scratch.for_session(spark).uri).rstrip("/")
        self.grain = grain or Grain(spark.conf.get(GRAIN_SETTING, Grain.MONTH.value))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        layout: PartitionLayout = SINGLE_PARTITION,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, layout)

    def periodic_table(
        self,
        name: str,
        schema: StructType | str,
        layout_factory: Callable[[Grain], PartitionLayout],
    ) -> Table:
        """Return a time-partitioned table, with the granularity resolved per table."""
        grain = Grain(self.spark.conf.get(f"{GRAIN_SETTING}.{name}", self.grain.value))
        return self._as_stored(
            name, schema, [layout_factory(g) for g in (grain, *Grain)]
        )

    def hourly_table(self, name: str, schema: StructType | str) -> Table:
        """Return a table of hourly totals, time-partitioned on `system_hour`."""
        return self.periodic_table(
            name, schema, partial(layouts.by_time, "system_hour")
        )

    def daily_table(self, name: str, schema: StructType | str) -> Table:
        """Return a table of daily metrics, time-partitioned on `date_key`."""
        return self.periodic_table(
            name, schema, partial(layouts.by_date_key, "date_key")
        )

    def weekly_table(self, name: str, schema: StructType | str) -> Table:
        """Return a table of weekly records, time-partitioned on `iso_year` and `iso_week`."""
        return self.periodic_table(
            name, schema, partial(layouts.by_week, "iso_year", "iso_week")
        )

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> Table:
        """Return a table that is upserted by key and has no time partitioning."""
        return self._as_stored(name, schema, [layouts.by_key(keys), SINGLE_PARTITION])

    def insert_only(self, name: str, schema: StructType | str) -> InsertOnlyTable:
        return InsertOnlyTable(self.spark, self.path(name), schema)

    def dimension(self, column: str) -> Dimension:
        return Dimension(self.spark, self.path(f"dim_{column}"), column)

    @property
    def dim_product(self) -> InsertOnlyTable:
        return self.insert_only("dim_product", DIM_PRODUCT_SCHEMA)

    @property
    def fact_production(self) -> Table:
        return self.hourly_table("fact_production", FACT_PRODUCTION_SCHEMA)

    @property
    def fact_estimate(self) -> Table:
        return self.daily_table("fact_estimate", FACT_ESTIMATE_SCHEMA)

    @property
    def fact_projection(self) -> Table:
        return self.daily_table("fact_projection", FACT_PROJECTION_SCHEMA)

    @property
    def fact_budget(self) -> Table:
        return self.weekly_table("fact_budget", FACT_BUDGET_SCHEMA)

    @property
    def budget_quarantine(self) -> Table:
        schema = f"{SCHEMAS['budget_results']}, run_ts timestamp_ntz"
        return self.weekly_table("budget_quarantine", schema)

    @property
    def budget_staging(self) -> Table:
        """Budget lines from workbooks and other inputs; `source` is each line's source file."""
        return self.weekly_table(
            "budget_staging", f"{SCHEMAS['budget_staging']}, source string"
        )

    def _as_stored(
        self, name: str, schema: StructType | str, candidates: Sequence[PartitionLayout]
    ) -> Table:
        """Open the table with the layout matching its directories, or else the first candidate."""
        dir_names = Location(self.spark, self.path(name)).names()
        partition_columns = {dir_name.partition("=")[0] for dir_name in dir_names}
        matching_layouts = (
            layout for layout in candidates if layout.name in partition_columns
        )
        return self.table(name, schema, next(matching_layouts, candidates[0]))
