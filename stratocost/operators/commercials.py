"""Commercial terms on a group summary: discount, margin, savings and inclusion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months over which the portfolio's savings are reported.
PORTFOLIO_MONTHS = 60


@dataclass(frozen=True)
class Terms:
    discount: float = 0.0
    margin: float = 0.0
    cloud_discount: float = 0.0
    min_rate: float = 0.0


def apply_commercials(summary: DataFrame, terms: Terms) -> DataFrame:
    """Adds target, base, savings, rate and included.

    target = licence x (1 - discount) x (1 + margin) + infra, base = baseline
    x (1 - cloud discount); rate is -1 when base is 0; a group is included
    when its rate reaches the minimum and base is positive.  The margin is
    not capped at the discount.
    """
    target = F.col("licence_cost") * F.lit(1 - terms.discount) * F.lit(1 + terms.margin) + F.col("infra_cost")
    base = F.col("baseline_cost") * F.lit(1 - terms.cloud_discount)
    return (
        summary.withColumns({"target": target, "base": base})
        .withColumn("savings", F.col("base") - F.col("target"))
        .withColumn("rate", F.when(F.col("base") == 0, F.lit(-1.0)).otherwise(F.col("savings") / F.col("base")))
        .withColumn("included", (F.col("rate") >= F.lit(terms.min_rate)) & (F.col("base") > 0))
    )


def portfolio_summary(committed: DataFrame, months: int = PORTFOLIO_MONTHS) -> DataFrame:
    """Totals over the included groups; zeros and a null rate when none is included."""
    inc = committed.where("included")
    return inc.agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("arrays"), F.lit(0)).cast("long").alias("arrays"),
        F.coalesce(F.sum("capacity_gib"), F.lit(0.0)).alias("capacity_gib"),
        F.coalesce(F.sum("base"), F.lit(0.0)).alias("base"),
        F.coalesce(F.sum("target"), F.lit(0.0)).alias("target"),
    ).select(
        "groups", "arrays", "capacity_gib", "base", "target",
        (F.col("base") - F.col("target")).alias("savings"),
        F.try_divide(F.col("base") - F.col("target"), F.when(F.col("base") != 0, F.col("base"))).alias("rate"),
        ((F.col("base") - F.col("target")) * F.lit(months)).alias("savings_60"),
    )


def apply_commercials_by(summary: DataFrame, terms: DataFrame, key: str = "scenario_id") -> DataFrame:
    """``apply_commercials`` with the terms of each row's scenario.

    ``terms`` has one small row per scenario: discount, margin,
    cloud_discount and min_rate; it is broadcast to the summary.
    """
    t = terms.select(key, F.col("discount").alias("_d"), F.col("margin").alias("_g"),
                     F.col("cloud_discount").alias("_c"), F.col("min_rate").alias("_m"))
    j = summary.join(F.broadcast(t), key)
    target = F.col("licence_cost") * (F.lit(1.0) - F.col("_d")) * (F.lit(1.0) + F.col("_g")) + F.col("infra_cost")
    base = F.col("baseline_cost") * (F.lit(1.0) - F.col("_c"))
    return (
        j.withColumns({"target": target, "base": base})
        .withColumn("savings", F.col("base") - F.col("target"))
        .withColumn("rate", F.when(F.col("base") == 0, F.lit(-1.0)).otherwise(F.col("savings") / F.col("base")))
        .withColumn("included", (F.col("rate") >= F.col("_m")) & (F.col("base") > 0))
        .drop("_d", "_g", "_c", "_m")
    )
