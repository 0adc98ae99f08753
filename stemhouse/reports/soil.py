"""Report comparing irrigation readings with production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, explode, lit, when

from stemhouse.feeds.reading import read_valid_files, parse_feed_rows
from stemhouse.feeds.specs import standard_feed
from stemhouse.functions.dates import week_start
from stemhouse.functions.measures import total
from stemhouse.operators.shape import union_by_name
from stemhouse.plans.lookups import having, weekly_farm_stems
from stemhouse.sources.tables import Sources
from stemhouse.warehouse import Warehouse


def soil_tension_vs_production(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each farm's weekly soil tension with its stem totals for that week and the next."""
    sources = Sources(spark, data_dir)
    spec = standard_feed("TENSIOMETRIA")
    files = read_valid_files(sources, [spec], Warehouse(spark, root), "soil_report")
    soil_df = having(
        parse_feed_rows(files, spec), "reading_date", "farm", "tension_kpa"
    ).select("farm", week_start(col("reading_date")).alias("week_start"), "tension_kpa")
    # Emit each weekly total twice: for its own week, and as the previous week's `next_week_stems`.
    production_df = (
        weekly_farm_stems(sources)
        .withColumn("days_later", explode(lit([0, 7])))
        .withColumn("week_start", date_sub("week_start", "days_later"))
    )
    return (
        union_by_name([soil_df, production_df])
        .groupBy("farm", "week_start")
        .agg(
            count("tension_kpa").alias("readings"),
            avg("tension_kpa").alias("mean_kpa"),
            F.max("tension_kpa").alias("max_kpa"),
            total(when(col("days_later") == 0, col("stems"))).alias("stems"),
            total(when(col("days_later") == 7, col("stems"))).alias("next_week_stems"),
        )
        .filter(col("readings") > 0)
    )
