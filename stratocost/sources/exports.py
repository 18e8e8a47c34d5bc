"""Disk inventory export files (CSV) and their column mapping.

Exports from different tools name and order their columns differently, and
their cells may hold line breaks.  So each file is read whole by one task,
which finds the file's own header layout and brings its records to the
canonical fields.  Nothing about the files reaches the driver.  File names
match ``.csv`` in any letter case.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.operators.cleaning import RAW_FIELDS, UNMAPPED_DEFAULTS

# Header names by which exports are known to call each field.  A field's own name counts too.
HEADER_ALIASES: dict[str, list[str]] = {
    "disk_id": [],
    "captured_at": [],
    "vm_name": [
        "vm count", "vmcount", "count", "compute count", "number of vms", "num vms", "vms", "vm_name", "vm name", "vmname",
        "hostname", "host name", "machine name", "server name", "compute name",
    ],
    "subscription": [
        "subscription", "subscription id", "subscriptionid", "account", "account id", "accountid", "account name",
        "accountname",
    ],
    "region": ["region", "location", "azureregion", "azure region", "datacenter", "az region"],
    "zone": ["zone", "availability zone", "availabilityzone", "az", "azurezone", "azure zone"],
    "vnet": ["vnet", "vnet name", "vnetname", "vpc", "network", "virtual network"],
    "disk_type": ["disk type", "disktype", "sku", "storage type", "tier", "disk sku", "type"],
    "disk_size": [
        "disk size", "disksize", "allocated (gb)", "allocated gb", "allocated", "size", "size (gb)", "capacity",
        "provisioned (gb)", "provisioned size", "disk size (gib)", "gib", "gb",
    ],
    "iops": ["iops", "disk iops", "diskiops", "provisioned iops", "provisioned_iops", "disk iops (read+write)"],
    "mbps": [
        "mbps", "throughput", "bandwidth", "disk bw", "diskbw", "provisioned_bw", "provisioned bw", "throughput (mbps)", "bw",
    ],
    "disk_status": ["disk status", "disk state", "diskstate", "state", "status"],
    "os_type": ["os type", "ostype", "os", "operating system", "host type", "hosttype"],
    "root_flag": ["root", "os disk", "osdisk", "is os disk", "boot", "root flag"],
    "disk_usage": ["used (gb)", "used gb", "used", "disk usage", "consumed (gb)", "used capacity", "used (gib)"],
    "snapshot_gb": [
        "snapshotprovisionedcapacitygb", "snapshot provisioned capacity gb", "snapshot provisioned (gb)",
        "snapshot provisioned gb", "snapshot provisioned",
    ],
    "snapshot_count": ["snapshotcount", "snapshot count", "total snapshots", "snapshots"],
    "description": [],
    "min_sku": [],
}
REQUIRED = ["disk_type", "disk_size"]  # a file without these fields is refused whole

# Header written by ``write_exports``, in order.
EXPORT_HEADER = [
    "disk_id", "vm_name", "subscription", "region", "zone", "vnet", "disk_type", "disk_size", "iops", "mbps",
    "disk_status", "os_type", "root_flag", "description", "min_sku",
]

CSV_GLOB = "*.[cC][sS][vV]"
BATCH_RECORDS = 10_000  # records that a task hands on at a time
FIELDS = ["disk_id", "captured_at", *RAW_FIELDS]


def map_header(header: Sequence[str], aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES,
               overrides: Mapping[str, int] | None = None) -> dict[str, int]:
    """Field -> column position: the first column whose trimmed, lower-cased name is the field's or an alias."""
    names = [h.strip().lower() for h in header]
    out: dict[str, int] = {}
    for field, accepted in aliases.items():
        place = next((i for i, name in enumerate(names) if name == field or name in accepted), None)
        if place is not None:
            out[field] = place
    for field, pos in (overrides or {}).items():
        if 0 <= pos < len(header):
            out[field] = pos
        else:
            out.pop(field, None)
    return out


def records(content: bytes, aliases: Mapping[str, Sequence[str]]) -> Iterator[tuple[int, list, str | None]]:
    """(line_no, values of ``FIELDS``, reason for refusal) of every record of one file.

    The header is line 1, and a record that spans lines counts as one.
    """
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(content.decode("utf-8-sig", errors="replace"), newline=""))
    header = next(reader, [])
    mapping = map_header(header, aliases)
    missing = [field for field in REQUIRED if field not in mapping]
    if missing:
        yield 1, [None] * len(FIELDS), "no column for " + " and ".join(missing)
        return
    places = [mapping.get(field, len(header) + i) for i, field in enumerate(FIELDS)]
    defaults = [UNMAPPED_DEFAULTS.get(field) for field in FIELDS]
    for line_no, cells in enumerate(filter(None, reader), 2):
        reason = "more cells than the header" if len(cells) > len(header) else None
        cells = cells[: len(header)] + [None] * (len(header) - len(cells)) + defaults
        yield line_no, [cells[place] or None for place in places], reason


def read_exports(
    spark: SparkSession,
    root: str,
    aliases: Mapping[str, Sequence[str]] = HEADER_ALIASES,
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): every export record below ``root`` in canonical raw fields.

    Cells stay as written; an empty cell is null.  ``export_file`` is the path
    below ``root``.  Fields that a file lacks take their defaults, short
    records are padded with nulls.  ``rejected`` holds records with more cells
    than their header, and one row for each file without a disk type or size
    column, with the reason.  Both read the files when they are used; store them
    if they are needed more than once.  A file must fit into a task's memory.
    """
    base = urlsplit(root).path.rstrip("/") + "/"

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name, pending = path.as_py(), []
                name = name.partition(base)[2] or name
                for record in records(content.as_py(), aliases):
                    pending.append(record)
                    if len(pending) == BATCH_RECORDS:
                        yield as_batch(name, pending)
                        pending = []
                if pending:
                    yield as_batch(name, pending)

    def as_batch(name: str, found: list) -> pa.RecordBatch:
        lines, values, reasons = zip(*found)
        texts = [pa.array(column, pa.string()) for column in [[name] * len(found), *zip(*values), reasons]]
        return pa.record_batch([texts[0], pa.array(lines, pa.int64()), *texts[1:]], names=["export_file", "line_no", *FIELDS, "reason"])

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CSV_GLOB)
        .load(root)
        .select("path", "content")
    )
    schema = "export_file string, line_no long, " + ", ".join(f"{field} string" for field in [*FIELDS, "reason"])
    found = files.mapInArrow(parse, schema)
    return found.where("reason IS NULL").drop("reason"), found.where("reason IS NOT NULL")


def write_exports(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Writes planned or generated disk rows as export CSV files with a header.

    ``rows`` carries canonical columns (account, network, size_gib, root,
    status may stand for subscription, vnet, disk_size, root_flag,
    disk_status).
    """
    rename = {"account": "subscription", "network": "vnet", "size_gib": "disk_size", "root": "root_flag",
              "status": "disk_status"}
    cols = []
    for c in EXPORT_HEADER:
        src = next((k for k, v in rename.items() if v == c and k in rows.columns), None)
        if c in rows.columns:
            cols.append(F.col(c).cast("string").alias(c))
        elif src is not None:
            cols.append(F.col(src).cast("string").alias(c))
        elif c == "disk_status":
            cols.append(F.lit("Attached").alias(c))
        elif c == "disk_id":
            key = [x for x in ("vm_name", "drive_no") if x in rows.columns]
            cols.append(F.concat_ws("/", *[F.col(x).cast("string") for x in key]).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    out = rows.select(*cols)
    if files:
        out = out.repartition(files)
    out.write.mode("errorifexists").option("header", "true").option("escape", '"').csv(path)
