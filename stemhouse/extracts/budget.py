"""Budget load steps exposed as queries, for inspecting a batch before it is written."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_format

from stemhouse.conventions import DEFAULT_RUN_TIME, PLACEHOLDER_DATE, SYSTEM_ORIGIN
from stemhouse.feeds.specs import standard_feed
from stemhouse.functions.dates import parse_timestamp
from stemhouse.functions.measures import total
from stemhouse.operators.shape import conform_to_schema, with_constants
from stemhouse.plans.budget import BUDGET_KEY, has_bad_date, with_week_dates
from stemhouse.plans.calendar import search_year_range, week_midpoints
from stemhouse.sources.tables import Sources
from stemhouse.warehouse import FACT_BUDGET_SCHEMA

UNRESOLVED_LINES_SQL = (
    "SELECT * FROM budget_staging WHERE projected_date = DATE '1990-01-01'"
)


def unresolved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines that still have the placeholder date."""
    staged = Sources(spark, data_dir)["budget_staging"]
    return staged.filter(col("projected_date") == PLACEHOLDER_DATE)


LINES_BESIDE_THEIR_WEEK_SQL = """
    SELECT budget_staging.*, week_mid, week_month
    FROM budget_staging
    LEFT JOIN (
        SELECT iso_year, iso_week, week_mid, month_id AS week_month
        FROM week_calendar
        WHERE calendar_type = 'ISO' AND calendar_date = week_mid AND iso_year BETWEEN 2011 AND 2031
        QUALIFY week_mid = min(week_mid) OVER (PARTITION BY iso_year, iso_week)
    ) USING (iso_year, iso_week)
"""


def lines_beside_their_week(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Left join the staged lines to the calendar to add each week's midpoint date and month."""
    sources = Sources(spark, data_dir)
    weeks = week_midpoints(sources["week_calendar"], *search_year_range(as_of))
    return sources["budget_staging"].join(weeks, ["iso_year", "iso_week"], "left")


RESOLUTION_PREVIEW_SQL = f"""
    SELECT * EXCLUDE (week_mid, week_month)
             REPLACE (week_month AS month_id, week_mid AS projected_date)
    FROM ({LINES_BESIDE_THEIR_WEEK_SQL}) lines
    WHERE lines.projected_date = DATE '1990-01-01'
"""


def resolution_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Preview the unresolved lines as date resolution would write them back."""
    calendar = Sources(spark, data_dir)["week_calendar"]
    return with_week_dates(unresolved_lines(spark, data_dir), calendar, as_of)


STAGED_KEYS_SQL = "SELECT DISTINCT iso_year, iso_week, farm, origin FROM budget_staging"


def staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys in the staging table, whose lines a new batch would supersede."""
    return Sources(spark, data_dir)["budget_staging"].select(*BUDGET_KEY).distinct()


LINES_WITHOUT_MONEY_SQL = "SELECT * EXCLUDE (amount, remark) FROM budget_staging"


def lines_without_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines without amounts and remarks, for users restricted to volume data."""
    return Sources(spark, data_dir)["budget_staging"].drop("amount", "remark")


LINES_UNDER_WORKBOOK_HEADERS_SQL = """
    SELECT iso_year AS idYear, iso_week AS idSemana, month_id AS idMes, farm AS Finca,
           product AS Producto, stems AS Tallos, amount AS Valor, remark AS Nota,
           projected_date, origin, run_date
    FROM budget_staging
"""


def lines_under_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename staging columns to their workbook headers, to return lines to users for correction."""
    headers = {field.name: field.header for field in standard_feed("ppt_").fields}
    return Sources(spark, data_dir)["budget_staging"].withColumnsRenamed(headers)


STAGED_LINES_AS_FACT_SQL = """
    SELECT * EXCLUDE (run_date) REPLACE (projected_date::TIMESTAMP AS projected_date),
           NULL::TIMESTAMP AS run_ts
    FROM budget_staging
"""


def staged_lines_as_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged lines to the budget fact schema, with a null `run_ts`."""
    return conform_to_schema(
        Sources(spark, data_dir)["budget_staging"], FACT_BUDGET_SCHEMA
    )


UNDATED_EXTRACT_SQL = (
    "SELECT * REPLACE (DATE '1990-01-01' AS projected_date) FROM budget_results"
)


def undated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning system extract with the placeholder date, ready for date resolution."""
    extract = Sources(spark, data_dir)["budget_results"]
    return with_constants(extract, projected_date=PLACEHOLDER_DATE)


STAMPED_EXTRACT_SQL = """
    SELECT *, 'Sistema' AS origin, TIMESTAMP '2021-02-04 14:05:00' AS run_ts FROM budget_results
"""


def stamped_extract(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Add the origin and run time to the raw planning system extract, for an audit copy."""
    extract = Sources(spark, data_dir)["budget_results"]
    return with_constants(extract, origin=SYSTEM_ORIGIN, run_ts=as_of)


EXTRACT_DATE_READINGS_SQL = r"""
    WITH texts AS (
        SELECT projected_date, trim(projected_date, ' ') AS text, count(*) AS line_count
        FROM budget_results
        GROUP BY ALL
    )
    SELECT projected_date, line_count,
           if(text SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?'
              AND text >= '0001', try_cast(text AS TIMESTAMP), NULL) AS read_as,
           coalesce(text <> '' AND read_as IS NULL, false) AS is_quarantined
    FROM texts
"""


def extract_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each date string in the planning extract with its parsed value and quarantine flag."""
    return (
        Sources(spark, data_dir)["budget_results"]
        .groupBy("projected_date")
        .agg(count("*").alias("line_count"))
        .withColumn("read_as", parse_timestamp(col("projected_date")))
        .withColumn("is_quarantined", has_bad_date())
    )


MONTHLY_BUDGET_SQL = """
    SELECT origin, strftime(projected_date, '%Y-%m') AS month,
           coalesce(sum(stems), 0)::BIGINT AS stems
    FROM budget_staging
    WHERE projected_date <> DATE '1990-01-01'
    GROUP BY ALL
"""


def monthly_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stems of staged lines with resolved dates, by origin and `yyyy-MM` month."""
    return (
        Sources(spark, data_dir)["budget_staging"]
        .filter(col("projected_date") != PLACEHOLDER_DATE)
        .groupBy("origin", date_format("projected_date", "yyyy-MM").alias("month"))
        .agg(total("stems").alias("stems"))
    )
