"""Size tiers of the tiered managed-disk families.

A tiered disk is billed at the smallest tier whose upper bound holds its
size, and it gets that tier's provisioned IOPS and throughput whatever was
supplied.  The bands below are the published tier sheet and must stay exactly
as they are for prices to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tier upper bounds in GiB, then per family (tier name, IOPS, MBps).
# Premium SSD (family "premium"), Standard SSD ("standard_ssd"), Standard HDD ("hdd").
# The HDD sheet starts at S4 for every size up to 32 GiB.
TIER_SHEET = [
    # upper_gib, premium,               standard_ssd,          hdd
    (4,     ("P1", 120, 25),      ("E1", 500, 100),    ("S4", 500, 60)),
    (8,     ("P2", 120, 25),      ("E2", 500, 100),    ("S4", 500, 60)),
    (16,    ("P3", 120, 25),      ("E3", 500, 100),    ("S4", 500, 60)),
    (32,    ("P4", 120, 25),      ("E4", 500, 100),    ("S4", 500, 60)),
    (64,    ("P6", 240, 50),      ("E6", 500, 100),    ("S6", 500, 60)),
    (128,   ("P10", 500, 100),    ("E10", 500, 100),   ("S10", 500, 60)),
    (256,   ("P15", 1100, 125),   ("E15", 500, 100),   ("S15", 500, 60)),
    (512,   ("P20", 2300, 150),   ("E20", 500, 100),   ("S20", 500, 60)),
    (1024,  ("P30", 5000, 200),   ("E30", 500, 100),   ("S30", 500, 60)),
    (2048,  ("P40", 7500, 250),   ("E40", 500, 100),   ("S40", 500, 60)),
    (4096,  ("P50", 7500, 250),   ("E50", 500, 100),   ("S50", 500, 60)),
    (8192,  ("P60", 16000, 500),  ("E60", 2000, 400),  ("S60", 1300, 300)),
    (16384, ("P70", 18000, 750),  ("E70", 4000, 600),  ("S70", 2000, 500)),
    (32768, ("P80", 20000, 900),  ("E80", 6000, 750),  ("S80", 2000, 500)),
]

TIERED_FAMILIES = ("premium", "standard_ssd", "hdd")

# Largest size a tiered disk may have.
TIER_MAX_GIB = 32768

TIER_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType(), False),
        T.StructField("tier", T.StringType(), False),
        T.StructField("lo_gib", T.LongType(), False),
        T.StructField("hi_gib", T.LongType(), False),
        T.StructField("tier_iops", T.DoubleType(), False),
        T.StructField("tier_mbps", T.DoubleType(), False),
    ]
)


def tier_rows() -> list[tuple]:
    """One row per family and band; a band holds sizes in (lo_gib, hi_gib].

    Bands that share a tier name (HDD up to 32 GiB) are merged, and the first
    band of each family also holds size 0 (lo_gib is -1).
    """
    rows = []
    for f_idx, family in enumerate(TIERED_FAMILIES):
        lo = -1
        for i, entry in enumerate(TIER_SHEET):
            hi = entry[0]
            tier, iops, mbps = entry[1 + f_idx]
            nxt = TIER_SHEET[i + 1][1 + f_idx][0] if i + 1 < len(TIER_SHEET) else None
            if nxt == tier:
                continue
            rows.append((family, tier, lo, hi, float(iops), float(mbps)))
            lo = hi
    return rows


def tier_table(spark: SparkSession) -> DataFrame:
    """The band table as a small DataFrame (39 rows)."""
    return spark.createDataFrame(tier_rows(), TIER_SCHEMA)
