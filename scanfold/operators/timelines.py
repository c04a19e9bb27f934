"""Findings set against scans before and after them.

Scans of a host are few compared with its findings. Questions about time are
therefore answered once per host and scan time, in windows over scans only, and
joined to the findings by that key. Adaptive execution splits a host that holds
a large share of the findings in these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanfold.functions import epoch_seconds_to_timestamp
from scanfold.functions.risk import MEDIUM
from scanfold.operators.ports import host_scan_times, hosts_up, open_port_rows

MICROSECONDS_A_DAY = 86_400_000_000


def finding_port_state(nessus: DataFrame, nmap_hosts: DataFrame) -> DataFrame:
    """Whether the last Nmap scan of the host before each finding saw the finding's port open.

    ``nessus`` holds standardized findings; those without host, port or
    protocol are left out, repeated ones stay. The scan's columns are null for
    findings without a scan time and for hosts that were not scanned before.
    """
    findings = nessus.filter((F.col("port") > 0) & F.col("ip").isNotNull() & F.col("protocol").isNotNull()).select(
        "source_file", "source_row", "ip", "port", "protocol", "vuln_name", "risk_rank", "scan_time"
    )
    scans = host_scan_times(nmap_hosts).select("ip", "source_file", epoch_seconds_to_timestamp("at").alias("time"))
    asked = findings.select("ip", F.col("scan_time").alias("time")).filter("time is not null").distinct()
    # In time order, every asked time takes over the last scan before it; a scan at the same time comes first.
    events = scans.select("ip", "time", F.struct(F.col("source_file").alias("nmap_file"), F.col("time").alias("nmap_time")).alias("scan"))
    events = events.unionByName(asked.withColumn("scan", F.lit(None).cast(events.schema["scan"].dataType)))
    so_far = Window.partitionBy("ip").orderBy("time", F.asc_nulls_last("scan.nmap_file")).rowsBetween(Window.unboundedPreceding, 0)
    last = events.withColumn("last", F.last("scan", ignorenulls=True).over(so_far)).filter("scan is null and last is not null")
    last = last.select("ip", F.col("time").alias("scan_time"), "last.nmap_file", "last.nmap_time")
    opened = open_port_rows(hosts_up(nmap_hosts)).select("ip", F.col("source_file").alias("nmap_file"), "port", "protocol", F.lit(True).alias("open"))
    joined = findings.join(last, ["ip", "scan_time"], "left").join(opened.distinct(), ["ip", "nmap_file", "port", "protocol"], "left")
    port_open = F.when(F.col("nmap_file").isNotNull(), F.coalesce("open", F.lit(False)))
    return joined.select(*findings.columns, "nmap_file", "nmap_time", port_open.alias("port_open"))


def time_to_fix(nessus: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per plugin: fixed and open findings of medium risk or above, and how many days fixes took.

    A finding (ip, port, protocol, plugin; nulls equal) is fixed by the first
    scan of its host that comes after the last one that reported it. The
    percentiles come from mergeable sketches; a percentile is off by at most
    one ``accuracy``-th of the findings.
    """
    timed = nessus.filter(F.col("ip").isNotNull() & F.col("scan_time").isNotNull())
    scans = timed.select("ip", "scan_time").distinct()
    following = F.lead("scan_time").over(Window.partitionBy("ip").orderBy("scan_time"))
    scans = scans.select("ip", F.col("scan_time").alias("last_seen"), following.alias("fixed_at"))
    findings = timed.filter((F.col("risk_rank") >= MEDIUM) & F.col("plugin_id").isNotNull())
    findings = findings.groupBy("ip", "port", "protocol", "plugin_id").agg(F.min("scan_time").alias("first_seen"), F.max("scan_time").alias("last_seen"))
    days = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("fixed_at")) / MICROSECONDS_A_DAY
    took = findings.join(scans, ["ip", "last_seen"]).select("plugin_id", days.alias("days"))
    return took.groupBy("plugin_id").agg(
        F.count("days").alias("n_fixed"),
        F.count_if(F.col("days").isNull()).alias("n_open"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
        F.percentile_approx("days", 0.9, accuracy).alias("p90_days"),
    )
