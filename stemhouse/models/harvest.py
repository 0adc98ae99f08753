"""Weekly harvest prediction from farm forecasts.

Each forecast and each farm has its own bias. The model is a linear blend of the four forecasts that
minimizes absolute error, multiplied by correction factors per farm and per farm and variety. The
correction levels and their shrinkage are selected on the last weeks of the training period.
Training runs a few aggregations and collects only about twenty sums to the driver at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from logging import getLogger

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    when,
)

from stemhouse.functions.dates import week_start
from stemhouse.functions.measures import safe_ratio, total
from stemhouse.operators.joins import lookup_join
from stemhouse.operators.totals import union_and_sum
from stemhouse.plans.lookups import having, filter_production
from stemhouse.session import run_concurrently
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Scratch
from stemhouse.warehouse import Warehouse

log = getLogger(__name__)

CASE_KEYS = ("farm_id", "variety_id", "week_start")
FORECAST_COLUMNS = ("estimate", "estimate_1", "estimate_2", "projection")
REWEIGHTING_PASSES = 3
VALIDATION_WEEKS = 8
FARM = ("farm_id",)
CROP = ("farm_id", "variety_id")
# Residuals below this many stems get equal weight, so that an exact fit cannot dominate.
ERROR_FLOOR = 10.0
# Cap a case's influence at this many typical cases, however often its rows were duplicated.
MAX_INFLUENCE = 10
SCORE_SCHEMA = "cases bigint, model_error double, estimate_error double"


@dataclass(frozen=True)
class CorrectionConfig:
    """Bias correction settings: the grouping `levels` to apply in order, and their shrinkage.

    A key with `half_trust` cases gets half of its estimated correction, and an unseen key gets
    none. Actual-to-predicted ratios above `max_miss` are treated as data entry errors and clipped.
    """

    levels: tuple[tuple[str, ...], ...] = ()
    half_trust: int = 10
    max_miss: float = 2.0


CORRECTION_CONFIGS = [CorrectionConfig()] + [
    CorrectionConfig(levels, *regularization)
    for levels in ((FARM,), (CROP,), (FARM, CROP))
    for regularization in ((30, 1.5), (10, 2.0), (3, 4.0))
]


@dataclass(frozen=True)
class HarvestModel:
    """One weight per forecast, plus correction `factor` tables keyed by their other columns."""

    weights: Sequence[float]
    corrections: Sequence[DataFrame] = ()

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add a non-negative `predicted_stems` column."""
        cases = cases.withColumn(
            "predicted_stems", greatest(_blend_forecasts(self.weights), lit(0.0))
        )
        corrected = col("predicted_stems") * coalesce("factor", lit(1.0))
        for factors in self.corrections:
            cases = lookup_join(cases, factors, factors.drop("factor").columns)
            cases = cases.withColumn("predicted_stems", corrected).drop("factor")
        return cases


def build_weekly_cases(sources: Sources) -> DataFrame:
    """Sum the forecasts and `actual_stems` for each farm, variety and week that has forecasts."""

    def key_by_week(df: DataFrame, date_col: str, *measures: Column | str) -> DataFrame:
        valid_rows = having(df, "farm_id", "variety_id", date_col)
        return valid_rows.withColumn("week_start", week_start(col(date_col))).select(
            *CASE_KEYS, *measures
        )

    forecast_count = lit(1).alias("forecast_rows")
    actual = col("stems").alias("actual_stems")
    return union_and_sum(
        CASE_KEYS,
        key_by_week(
            sources["daily_estimates"],
            "production_date",
            *FORECAST_COLUMNS,
            forecast_count
        ),
        key_by_week(filter_production(sources["movements"]), "work_date", actual),
    ).filter(col("forecast_rows") > 0)


def select_correction_config(
    cases: DataFrame, validation_start: date
) -> CorrectionConfig:
    """Return the config with the lowest error on a time-based holdout. Ties go to the first."""
    is_training = col("week_start") < validation_start
    training = cases.filter(is_training)
    validation = cases.filter(~is_training)
    blend = _fit_blend(training)
    absolute_error = total(F.abs(col("predicted_stems") - col("actual_stems")))

    def evaluate_config(config: CorrectionConfig) -> int:
        with Scratch(cases.sparkSession) as scratch:
            model = _fit_correction(blend, training, config, scratch)
            return round(model.predict(validation).agg(absolute_error).first()[0])

    errors = run_concurrently(cases.sparkSession, evaluate_config, CORRECTION_CONFIGS)
    return CORRECTION_CONFIGS[errors.index(min(errors))]


def train(
    cases: DataFrame, scratch: Scratch, config: CorrectionConfig = CorrectionConfig()
) -> HarvestModel:
    """Fit the forecast blend, then each correction level of `config` in order."""
    return _fit_correction(_fit_blend(cases), cases, config, scratch)


def _fit_blend(cases: DataFrame) -> HarvestModel:
    """Fit the blend weights by iteratively reweighted least squares."""
    floor = lit(ERROR_FLOOR)
    magnitude = greatest(
        floor, *(F.abs(name) for name in (*FORECAST_COLUMNS, "actual_stems"))
    )
    typical_magnitude = cases.agg(exp(avg(F.log(magnitude)))).first()[0] or ERROR_FLOOR
    influence = least(MAX_INFLUENCE * typical_magnitude / magnitude, lit(1.0))

    # The first pass assumes errors scale with magnitude; later passes use the previous residuals.
    weights = np.array([1.0, 0.0, 0.0, 0.0])
    error_scale = magnitude
    for _ in range(REWEIGHTING_PASSES):
        weights = _solve_weighted_least_squares(cases, influence / error_scale, weights)
        error_scale = greatest(
            floor, F.abs(col("actual_stems") - _blend_forecasts(weights))
        )
    return HarvestModel(weights.tolist())


def _fit_correction(
    model: HarvestModel, cases: DataFrame, config: CorrectionConfig, scratch: Scratch
) -> HarvestModel:
    """Add an actual-to-predicted `factor` per key, shrunk towards 1 for keys with few cases."""
    ratio = safe_ratio(col("actual_stems"), col("predicted_stems"))
    clipped_ratio = (
        when(ratio < 0, 0.0)
        .when(ratio > config.max_miss, config.max_miss)
        .otherwise(ratio)
    )
    correction_weight = count(ratio) / (count(ratio) + config.half_trust)
    factor = (1 + correction_weight * (avg(clipped_ratio) - 1)).alias("factor")
    for keys in config.levels:
        factors = scratch.hold(model.predict(cases).groupBy(*keys).agg(factor)).rows
        model = HarvestModel(model.weights, [*model.corrections, factors])
    return model


def _blend_forecasts(weights: Sequence[float]) -> Column:
    return sum(
        col(name) * float(weight) for name, weight in zip(FORECAST_COLUMNS, weights)
    )


def _solve_weighted_least_squares(
    cases: DataFrame, case_weight: Column, initial_weights: np.ndarray
) -> np.ndarray:
    """Solve the weighted normal equations, keeping `initial_weights` where underdetermined."""
    moment_rows = (
        array(
            *(
                total(case_weight * col(x) * col(y))
                for y in (*FORECAST_COLUMNS, "actual_stems")
            )
        )
        for x in FORECAST_COLUMNS
    )
    moments = np.array(cases.agg(array(*moment_rows).alias("moments")).first().moments)
    gram, target = moments[:, :-1], moments[:, -1]
    return (
        initial_weights
        + np.linalg.lstsq(gram, target - gram @ initial_weights, rcond=1e-10)[0]
    )


def score(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute errors of the model and the main estimate."""
    actual = col("actual_stems")
    return predictions.agg(
        count("*").alias("cases"),
        total(F.abs(col("predicted_stems") - actual)).alias("model_error"),
        total(F.abs(col("estimated_stems") - actual)).alias("estimate_error"),
    )


def learned_weekly_harvest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_week: date = date(2020, 12, 7),
    weeks: int = 8,
) -> DataFrame:
    """Train on the weeks before `first_week` and predict `weeks` weeks starting from it.

    The errors of the model and the main estimate are logged and stored in `harvest_model_scores`.
    """
    sources = Sources(spark, data_dir)
    scratch = Scratch.for_session(spark)
    week = col("week_start")
    cases = build_weekly_cases(sources).filter(
        week < first_week + timedelta(weeks=weeks)
    )
    cases = scratch.hold(cases).rows
    training = cases.filter(week < first_week)
    config = select_correction_config(
        training, first_week - timedelta(weeks=VALIDATION_WEEKS)
    )
    predictions = (
        train(training, scratch, config)
        .predict(cases.filter(week >= first_week))
        .withColumnRenamed("estimate", "estimated_stems")
        .select(*CASE_KEYS, "estimated_stems", "actual_stems", "predicted_stems")
    )
    scores_table = Warehouse(spark, root).table("harvest_model_scores", SCORE_SCHEMA)
    scores_table.reload(score(predictions))
    log.info("harvest model of %s: %s", config, scores_table.read().first().asDict())
    return predictions
