"""Production reports by company, product, site and farm.

Movements are pre-aggregated before joining lookup tables, so a high-volume farm or variety is
reduced to a few rows and does not skew the joins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
)

from stemhouse.functions.dates import month_start, week_start
from stemhouse.functions.measures import safe_ratio, total
from stemhouse.functions.sketches import distinct_sketch, fingerprint
from stemhouse.operators.joins import lookup_join, semi_join
from stemhouse.plans import products
from stemhouse.plans.lookups import filter_production, with_company, with_variety_name
from stemhouse.sources.tables import Sources

# Variety lists are built in chunks, each covering a range of 2 ** 16 ids.
LIST_CHUNK_BITS = 16


def weekly_production_by_color_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly stem totals per company, split into spray roses, reds and other colours."""
    sources = Sources(spark, data_dir)
    red_df = (
        sources.code_list("color").filter(col("color") == products.RED_COLOR).distinct()
    )
    color_class = products.color_class(col("product"), col("color").isNotNull())
    color_classes_df = (
        sources["varieties"]
        .join(sources["products"], "product_id", "left")
        .join(red_df, "color_id", "left")
        .select("variety_id", color_class.alias("color_class"))
    )
    class_by_column = {
        "spray_stems": products.SPRAY_CLASS,
        "red_stems": products.RED_CLASS,
        "color_stems": products.OTHER_CLASS,
    }
    return (
        filter_production(sources["movements"])
        .groupBy(
            week_start(col("work_date")).alias("week_start"), "farm_id", "variety_id"
        )
        .agg(F.sum("stems").alias("stems"))
        .transform(lookup_join, color_classes_df, ["variety_id"])
        .fillna({"color_class": products.OTHER_CLASS})
        .transform(with_company, sources)
        .groupBy("week_start", "company_id")
        .agg(
            *(
                total(when(col("color_class") == label, col("stems"))).alias(name)
                for name, label in class_by_column.items()
            ),
            total("stems").alias("total_stems"),
        )
    )


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up production by company, master product and month, with subtotals and a grand total.

    `depth` is the number of columns a row is grouped by. It distinguishes a subtotal from a group
    whose key is actually null.
    """
    sources = Sources(spark, data_dir)
    masters_df = sources["varieties"].join(sources["products"], "product_id")
    rollup_cols = ("company_id", "master_id", "month_start")
    return (
        filter_production(sources["movements"])
        .groupBy(
            month_start(col("work_date")).alias("month_start"), "farm_id", "variety_id"
        )
        .agg(count("*").alias("row_count"), F.sum("stems").alias("stems"))
        .transform(
            lookup_join, masters_df.select("variety_id", "master_id"), ["variety_id"]
        )
        .transform(with_company, sources)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("row_count").alias("row_count"),
            total("stems").alias("stems"),
            count_distinct("variety_id").alias("variety_count"),
        )
        .select("depth", *rollup_cols, "row_count", "stems", "variety_count")
    )


def top_varieties_per_company(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each company's `top_n` varieties per month, with their share of its production.

    Monthly totals are aggregated separately. Computing them with a window would prevent Spark from
    limiting each task's rows to the top N before the shuffle.
    """
    sources = Sources(spark, data_dir)
    group_cols = ["company_id", "month_start"]
    variety_totals_df = (
        filter_production(sources["movements"], "work_date", "variety_id")
        .groupBy(
            month_start(col("work_date")).alias("month_start"), "farm_id", "variety_id"
        )
        .agg(F.sum("stems").alias("stems"))
        .transform(with_company, sources)
        .groupBy(*group_cols, "variety_id")
        .agg(total("stems").alias("stems"))
    )
    totals_df = variety_totals_df.groupBy(*group_cols).agg(
        F.sum("stems").alias("month_stems")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("stems"), "variety_id")
    share = safe_ratio(col("stems"), col("month_stems"))
    return (
        variety_totals_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .transform(lookup_join, totals_df, group_cols)
        .transform(with_variety_name, sources)
        .select(
            *group_cols, "place", "variety_id", "variety", "stems", share.alias("share")
        )
    )


def postharvest_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packing site's daily stem total, peak hour and rolling seven-day total."""
    group_cols = ["postharvest_id", "system_date"]
    peak_sort_key = struct("hour_stems", -col("hour"))
    site_window = Window.partitionBy("postharvest_id").orderBy(unix_date("system_date"))
    return (
        filter_production(Sources(spark, data_dir)["movements"], "system_ts")
        .withColumns(
            {"system_date": col("system_ts").cast("date"), "hour": hour("system_ts")}
        )
        .groupBy(*group_cols, "hour")
        .agg(total("stems").alias("hour_stems"))
        .groupBy(*group_cols)
        .agg(
            F.sum("hour_stems").alias("stems"),
            count("*").cast("int").alias("active_hours"),
            max_by("hour", peak_sort_key).alias("peak_hour"),
            F.max("hour_stems").alias("peak_stems"),
        )
        .withColumn(
            "trailing_week_stems", F.sum("stems").over(site_window.rangeBetween(-6, 0))
        )
    )


def farm_variety_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm's catalogued varieties in production as ascending, comma-separated ids.

    Ids are collected and sorted in chunks of bounded size, so the final aggregation only has to
    concatenate one string per chunk.
    """
    sources = Sources(spark, data_dir)
    pairs_df = filter_production(sources["movements"], "variety_id").select(
        "farm_id", "variety_id"
    )
    ids = sort_array(collect_list("variety_id"))
    chunks = sort_array(collect_list(struct("piece", "ids")))
    return (
        semi_join(pairs_df.distinct(), sources["varieties"], ["variety_id"])
        .groupBy("farm_id", shiftright("variety_id", LIST_CHUNK_BITS).alias("piece"))
        .agg(
            count("*").alias("size"),
            array_join(ids.cast("array<string>"), ",").alias("ids"),
        )
        .groupBy("farm_id")
        .agg(
            F.sum("size").alias("variety_count"),
            array_join(chunks["ids"], ",").alias("variety_ids"),
        )
    )


def weekly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct varieties, blocks and brands in production per week.

    Movements are scanned once into fixed-size weekly HyperLogLog sketches. The variety sketches
    are also merged to estimate a rolling eight-week distinct count.
    """
    metrics = {
        "variety_count": "variety_id",
        "block_count": "block_id",
        "brand_count": "brand",
    }
    sketches_df = (
        filter_production(Sources(spark, data_dir)["movements"], "work_date")
        .withColumns({name: fingerprint(column) for name, column in metrics.items()})
        .groupBy(week_start(col("work_date")).alias("own_week"))
        .agg(
            count("*").alias("row_count"),
            *(distinct_sketch(c).alias(c) for c in metrics),
        )
    )
    is_same_week = col("age") == 0
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(7))))
        .groupBy(date_add("own_week", col("age") * 7).alias("week_start"))
        .agg(
            F.max(when(is_same_week, col("row_count"))).alias("row_count"),
            *(
                F.max(when(is_same_week, hll_sketch_estimate(c))).alias(c)
                for c in metrics
            ),
            hll_sketch_estimate(hll_union_agg("variety_count")).alias(
                "variety_count_8w"
            ),
        )
        .filter(col("row_count").isNotNull())
    )
