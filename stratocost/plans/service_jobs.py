"""Service-model jobs: sizing, commercial terms, sweeps and run comparison.

The group demand table is aggregated from the parsed disks once and written
to the shared work folder; every scenario, sweep value and comparison then
reads that small table instead of the disks.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.operators.commercials import Terms, apply_commercials, portfolio_summary
from stratocost.operators.service import (
    SERVICE_ANALYSIS_COLUMNS,
    ServiceCatalog,
    ServiceParams,
    group_demand,
    service_rates,
    service_scenarios,
    service_summary,
    size_service,
)
from stratocost.plans.estate import Estate
from stratocost.session import cut_lineage
from stratocost.sources.datasets import save_runs

# Scenario used by the single-run views (the default service scenario).
PRIMARY_SCENARIO = 4
# Scenarios compared with the primary one.
FOLLOWER_SCENARIOS = (5, 6)
# Efficiency values of the sweep: 0.50 to 0.80 in steps of 0.05.
SWEEP_EFFICIENCIES = [round(0.50 + 0.05 * i, 2) for i in range(7)]


class ServiceRun:
    """Service sizing of one estate under its service scenarios."""

    def __init__(self, estate: Estate):
        self.estate = estate
        self.spark = estate.spark

    @cached_property
    def catalog(self) -> ServiceCatalog:
        return ServiceCatalog.from_table(self.estate.service_catalog)

    @cached_property
    def demand(self) -> DataFrame:
        return cut_lineage(group_demand(self.estate.usable, self.catalog.regions))

    @cached_property
    def params(self) -> dict[int, ServiceParams]:
        return {p.scenario_id: p for p in service_scenarios(self.estate.scenarios, self.catalog)}

    def summary(self, scenario_id: int) -> DataFrame:
        return service_summary(self.demand, self.catalog, self.params[scenario_id])

    def committed(self, scenario_id: int) -> DataFrame:
        p = self.params[scenario_id]
        return apply_commercials(self.summary(scenario_id), Terms(p.discount, p.margin, p.cloud_discount, p.min_rate))

    def all_summaries(self) -> DataFrame:
        parts = [self.summary(s) for s in sorted(self.params)]
        return reduce(DataFrame.unionByName, parts)

    def store(self) -> DataFrame:
        """Writes each scenario's summary as run ``service-<id>`` (one write); returns them read back."""
        sids = sorted(self.params)
        run_id = F.concat(F.lit("service-"), F.col("scenario_id").cast("string"))
        summaries = self.all_summaries().withColumn("run_id", run_id)
        scen = self.estate.scenarios.where(F.col("scenario_id").isin(sids)).withColumn("run_id", run_id)
        stored = save_runs(self.spark, "service", {"summary": summaries}, scen, self.estate.root)
        return stored["summary"].drop("run_id")


def service_rates_job(spark: SparkSession, root: str) -> DataFrame:
    e = Estate(spark, root)
    return service_rates(e.scenarios, ServiceCatalog.from_table(e.service_catalog))


def size_service_job(spark: SparkSession, root: str) -> DataFrame:
    run = ServiceRun(Estate(spark, root))
    sized = size_service(run.demand, run.catalog, run.params[PRIMARY_SCENARIO])
    return sized.select("group_id", "billed_gib", "arrays", "tier_mbps", "capacity_cost", "throughput_cost",
                        "target_cost")


def service_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return ServiceRun(Estate(spark, root)).store().select(*SERVICE_ANALYSIS_COLUMNS)


def apply_commercials_job(spark: SparkSession, root: str) -> DataFrame:
    run = ServiceRun(Estate(spark, root))
    return run.committed(PRIMARY_SCENARIO).select("group_id", "target", "base", "savings", "rate", "included")


def portfolio_summary_job(spark: SparkSession, root: str) -> DataFrame:
    run = ServiceRun(Estate(spark, root))
    return portfolio_summary(run.committed(PRIMARY_SCENARIO))


def efficiency_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    """Service sizing at seven efficiency values over one demand table."""
    run = ServiceRun(Estate(spark, root))
    base = run.params[PRIMARY_SCENARIO]
    parts = []
    for e in SWEEP_EFFICIENCIES:
        sized = size_service(run.demand, run.catalog, base.with_efficiency(e))
        parts.append(
            sized.agg(
                F.count(F.lit(1)).alias("groups"),
                F.sum("target_cost").alias("target_cost"),
                F.sum("baseline_cost").alias("baseline_cost"),
                F.count_if(F.col("target_cost") < F.col("baseline_cost")).alias("saving_groups"),
            ).select(F.lit(e).cast("double").alias("efficiency"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def compare_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Primary run's included groups with each follower's target cost side by side."""
    run = ServiceRun(Estate(spark, root))
    primary = run.committed(PRIMARY_SCENARIO).where("included").select(
        "group_id", "baseline_cost", F.col("target_cost").alias(f"target_{PRIMARY_SCENARIO}")
    )
    out = primary
    for sid in FOLLOWER_SCENARIOS:
        f = run.summary(sid).select("group_id", F.col("target_cost").alias(f"target_{sid}"))
        out = out.join(f, "group_id", "left")
    return out
