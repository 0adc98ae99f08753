"""Entry point for all table loads, with a run log for resuming interrupted runs."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from logging import getLogger
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from stemhouse.conventions import DEFAULT_RUN_TIME
from stemhouse.functions.measures import total
from stemhouse.operators.shape import union_by_name, with_constants
from stemhouse.plans.budget import open_staging, refresh_budget, resolve_staged_dates
from stemhouse.plans.forecasts import refresh_estimates, refresh_projections
from stemhouse.plans.production import refresh_production
from stemhouse.plans.products import load_products
from stemhouse.session import run_concurrently
from stemhouse.sources.tables import Sources
from stemhouse.warehouse import Warehouse

log = getLogger(__name__)

# The date from which a scheduled refresh reloads projections.
PROJECTION_START = date(2020, 1, 1)

DIMENSION_JOBS = ("dim_product",)
FACT_JOBS = (
    "fact_production",
    "fact_estimate",
    "fact_projection",
    "fact_budget",
    "budget_staging",
)
ALL_JOBS = DIMENSION_JOBS + FACT_JOBS

RUN_LOG_SCHEMA = (
    "run_ts timestamp_ntz, job string, outcome string, row_count bigint, seconds double, "
    "message string"
)


@dataclass(frozen=True)
class RefreshJobs:
    """Load jobs for one run. Each is named after its target and returns the written row count."""

    sources: Sources
    warehouse: Warehouse
    as_of: datetime
    projection_start: date

    def dim_product(self) -> int:
        return load_products(self.sources, self.warehouse)

    def fact_production(self) -> int:
        return refresh_production(self.sources, self.warehouse, self.as_of)

    def fact_estimate(self) -> int:
        return refresh_estimates(self.sources, self.warehouse, self.as_of)

    def fact_projection(self) -> int:
        return refresh_projections(
            self.sources, self.warehouse, self.as_of, self.projection_start
        )

    def fact_budget(self) -> int:
        return refresh_budget(self.sources, self.warehouse, self.as_of)

    def budget_staging(self) -> int:
        open_staging(self.sources, self.warehouse)
        return resolve_staged_dates(self.sources, self.warehouse, self.as_of)


class RunLog:
    """Records the success or failure of each job in the `run_log` table.

    Each run has its own partition, so the cost of resuming does not grow with the log.
    """

    def __init__(self, warehouse: Warehouse, as_of: datetime):
        self.table = warehouse.insert_only(
            f"run_log/run={as_of:%Y%m%dT%H%M%S.%f}", RUN_LOG_SCHEMA
        )
        self.as_of = as_of
        self._writing = Lock()

    def finished(self) -> set[str]:
        """Return the names of the jobs that have already succeeded for this run time."""
        succeeded = (
            self.table.read()
            .filter(col("outcome") == "succeeded")
            .select("job")
            .distinct()
        )
        return {row.job for row in succeeded.collect()}

    def run(self, name: str, job: Callable[[], int]) -> int:
        """Run a job and record its outcome, re-raising any exception."""
        start_time = time.monotonic()
        try:
            row_count = job()
        except Exception as error:
            self._record(name, start_time, outcome="failed", message=str(error))
            raise
        self._record(name, start_time, outcome="succeeded", row_count=row_count)
        return row_count

    def _record(self, name: str, start_time: float, **result: str | int) -> None:
        entry = {
            "run_ts": self.as_of,
            "job": name,
            "seconds": time.monotonic() - start_time,
            **result,
        }
        log.info("%(job)s %(outcome)s after %(seconds).1f s", entry)
        with self._writing:
            self.table.append(
                with_constants(self.table.spark.range(0, 1, 1, 1), **entry)
            )


def refresh_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    as_of: datetime,
    jobs: Sequence[str] = ALL_JOBS,
    resume: bool = True,
    projection_start: date = PROJECTION_START,
) -> dict[str, int]:
    """Run the named jobs with a shared run time and return each executed job's written row count.

    Dimensions load first; the other jobs have distinct targets and run concurrently. Every job is
    idempotent, so resuming only has to skip those that the run log marks as succeeded.
    """
    if unknown := set(jobs) - set(ALL_JOBS):
        raise ValueError(
            f"unknown jobs {sorted(unknown)}; choose from {list(ALL_JOBS)}"
        )
    refresh_jobs = RefreshJobs(sources, warehouse, as_of, projection_start)
    run_log = RunLog(warehouse, as_of)
    pending = set(jobs) - run_log.finished() if resume else set(jobs)

    def run_job(name: str) -> tuple[str, int]:
        return name, run_log.run(name, getattr(refresh_jobs, name))

    row_counts = {}
    for stage in (DIMENSION_JOBS, FACT_JOBS):
        row_counts.update(
            run_concurrently(sources.spark, run_job, (j for j in stage if j in pending))
        )
    return row_counts


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute one control total per stored target table, for reconciliation with the sources."""
    stems = col("stems")
    budget = union_by_name(
        table.read().select(stems)
        for table in (warehouse.fact_budget, warehouse.budget_quarantine)
    )
    measures_by_target = {
        "dim_product": (warehouse.dim_product.read(), count_distinct("variety_id")),
        "fact_production": (warehouse.fact_production.read(), total(stems)),
        "fact_estimate": (warehouse.fact_estimate.read(), total("estimate")),
        "fact_projection": (warehouse.fact_projection.read(), total(stems)),
        "fact_budget": (budget, total(stems)),
        "budget_staging": (warehouse.budget_staging.read(), total(stems)),
    }
    return union_by_name(
        df.select(lit(target).alias("target"), measure.alias("control_total"))
        for target, (df, measure) in measures_by_target.items()
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    stop_after: int = 3,
) -> DataFrame:
    """Run the first `stop_after` jobs, resume to run the rest, and return the control totals."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, root)
    refresh_warehouse(sources, warehouse, as_of, ALL_JOBS[:stop_after])
    refresh_warehouse(sources, warehouse, as_of)
    return control_totals(warehouse)
