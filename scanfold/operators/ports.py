"""Open-port observations from Nmap host records and prepared port sheets.

A scan is one source file; an endpoint is (ip, port, protocol). Only open
ports count. All statistics are single aggregations over the observation
rows, which the host records explode into inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanfold.functions import (
    blank_to_null,
    epoch_seconds_to_timestamp,
    file_name,
    normalize_protocol,
    parse_port,
    utrim,
)
from scanfold.operators.normalize import resolve_columns

PORT_SHEET_MARK = "开放端口"

# Header spellings of prepared open-port sheets, per field in order of preference.
PORT_SHEET_CANDIDATES: dict[str, tuple[str, ...]] = {
    "ip": ("IP", "主机"),
    "port": ("端口", "Port"),
    "service": ("服务", "Service"),
    "protocol": ("协议",),
    "found_at": ("发现时间",),
}
PORT_SHEET_FIELDS = tuple(PORT_SHEET_CANDIDATES)

_SHEET_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_SERIAL = r"^[0-9]+(\.[0-9]+)?$"


def host_ip(address: str = "address"):
    """The first IPv4 or IPv6 address of a host record; a leading MAC is skipped."""
    ips = F.filter(F.col(address), lambda a: F.lower(a["addrtype"]).isin("ipv4", "ipv6"))
    return F.get(ips, 0)["addr"]


def open_port_rows(hosts: DataFrame) -> DataFrame:
    """One row per open port entry of each host record, repeats kept."""
    exploded = hosts.select(
        host_ip().alias("ip"),
        epoch_seconds_to_timestamp("starttime").alias("discovered_at"),
        "source_file",
        "host_index",
        F.explode("ports").alias("p"),
    )
    return exploded.filter(F.lower(utrim(F.col("p.state"))) == "open").select(
        "ip",
        F.col("p.portid").cast("int").alias("port"),
        F.upper(F.col("p.protocol")).alias("protocol"),
        blank_to_null(F.col("p.service")).alias("service"),
        "discovered_at",
        "source_file",
        "host_index",
    )


def sheet_time(c) -> F.Column:
    """A sheet's discovery time: 'YYYY-MM-DD HH:MM:SS' or a day serial from 1899-12-30."""
    t = utrim(c)
    serial_seconds = F.round(t.try_cast("double") * 86400).cast("bigint")
    epoch_1899 = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    return (
        F.when(t.rlike(_SHEET_TIME), t.try_cast("timestamp_ntz"))
        .when(t.rlike(_DAY_SERIAL), F.timestamp_add("SECOND", serial_seconds, epoch_1899))
    )


def sheet_port_rows(cells: DataFrame, headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Port survey rows of prepared open-port workbooks (all listed ports are open).

    ``headers`` gives further header spellings by field.
    """
    candidates = {field: (*known, *(headers or {}).get(field, ())) for field, known in PORT_SHEET_CANDIDATES.items()}
    sheets = cells.filter(file_name("source_file").contains(PORT_SHEET_MARK))
    rows = resolve_columns(sheets, PORT_SHEET_FIELDS, na_is_null=False, candidates=candidates)
    return rows.select(
        "ip",
        parse_port("port").alias("port"),
        normalize_protocol("protocol").alias("protocol"),
        F.col("service"),
        sheet_time(F.col("found_at")).alias("discovered_at"),
        "source_file",
        "source_row",
    )


def port_survey(hosts: DataFrame, cells: DataFrame | None) -> DataFrame:
    """The port survey: Nmap open ports plus prepared open-port sheet rows."""
    nmap = open_port_rows(hosts).select(
        "ip", "port", "protocol", "service", "discovered_at", "source_file",
        F.col("host_index").cast("bigint").alias("source_row"),
    )
    if cells is None:
        return nmap
    return nmap.unionByName(sheet_port_rows(cells))


def observations(open_rows: DataFrame) -> DataFrame:
    """Open-port rows that name a host."""
    return open_rows.filter(F.col("ip").isNotNull())


def merge_host_scans(open_rows: DataFrame) -> DataFrame:
    """One row per open endpoint across repeated scans, with services and sources."""
    return (
        observations(open_rows)
        .groupBy("ip", "port", "protocol")
        .agg(
            F.array_sort(F.collect_set("service")).alias("services"),
            F.array_sort(F.collect_set("source_file")).alias("sources"),
            F.min("discovered_at").alias("first_seen"),
            F.max("discovered_at").alias("last_seen"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def open_endpoints(open_rows: DataFrame) -> DataFrame:
    """Distinct open (ip, port, protocol) endpoints."""
    return observations(open_rows).select("ip", "port", "protocol").distinct()


def port_frequency(open_rows: DataFrame, per_host: bool = True) -> DataFrame:
    """Per (port, protocol): scans with it open, and distinct hosts.

    With ``per_host`` a scan counts once per host it saw the port open on
    (distinct host and file pairs); otherwise once per file.
    """
    scans = F.count_distinct("ip", "source_file") if per_host else F.count_distinct("source_file")
    return (
        observations(open_rows)
        .groupBy("port", "protocol")
        .agg(scans.alias("n_open"), F.count_distinct("ip").alias("n_hosts"))
    )


def host_scans(hosts: DataFrame) -> DataFrame:
    """Per host ip: the number of scan files with any record of it."""
    return (
        hosts.select(host_ip().alias("ip"), "source_file")
        .filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count_distinct("source_file").alias("n_scans"))
    )


def port_persistence(open_rows: DataFrame, hosts: DataFrame, min_percent: int = 80) -> DataFrame:
    """Tell always-open from temporarily open ports on each host.

    n_open counts scans with the endpoint open; n_scans counts scans that saw
    the host at all. Fewer than two scans is 'undetermined'.
    """
    opened = (
        observations(open_rows)
        .groupBy("ip", "port", "protocol")
        .agg(F.count_distinct("source_file").alias("n_open"))
    )
    joined = opened.join(host_scans(hosts), "ip", "left")
    n_scans = F.coalesce(F.col("n_scans"), F.lit(0))
    status = (
        F.when(n_scans < 2, "undetermined")
        .when(F.col("n_open") * 100 >= n_scans * min_percent, "persistent")
        .otherwise("transient")
    )
    return joined.select("ip", "port", "protocol", "n_open", n_scans.alias("n_scans"), status.alias("status"))


def port_stats(open_rows: DataFrame) -> DataFrame:
    """Observations and hosts by port, by service and by protocol, in one pass.

    Each observation is emitted once per dimension and a single aggregation
    groups on (dimension, value); a null service is a group of its own.
    """
    dims = F.array(
        F.struct(F.lit("port").alias("d"), F.col("port").cast("string").alias("v")),
        F.struct(F.lit("service").alias("d"), F.col("service").alias("v")),
        F.struct(F.lit("protocol").alias("d"), F.col("protocol").alias("v")),
    )
    return (
        observations(open_rows)
        .select("ip", F.explode(dims).alias("x"))
        .groupBy(F.col("x.d").alias("dimension"), F.col("x.v").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_observations"), F.count_distinct("ip").alias("n_hosts"))
    )


def host_scan_times(hosts: DataFrame) -> DataFrame:
    """(ip, source_file, at) of every scan that saw a host up, with its time in epoch seconds; scans without one are left out."""
    up = hosts_up(hosts)
    return up.groupBy("ip", "source_file").agg(F.min("starttime").alias("at")).filter(F.col("at").isNotNull())


def hosts_up(hosts: DataFrame) -> DataFrame:
    """Records of hosts that were up and have an address, with ``ip``."""
    return hosts.filter(F.lower(utrim("status")) == "up").withColumn("ip", host_ip()).filter(F.col("ip").isNotNull())


def port_changes(hosts: DataFrame) -> DataFrame:
    """Ports that opened or closed on a host between one Nmap scan of it and the next.

    A scan of a host is one file in which the host was up; scans without a time
    are left out. Each port's scans are numbered by the host's own sequence, so a
    gap in the numbers is a closing followed by an opening, and no pair of scans
    is ever compared port by port. A host's first scan gives no row.
    """
    scans = host_scan_times(hosts)
    in_order = Window.partitionBy("ip").orderBy("at", "source_file")
    scans = scans.select(
        "ip",
        "source_file",
        F.row_number().over(in_order).alias("n"),
        F.struct("source_file", F.lag("at").over(in_order).alias("before"), "at").alias("scan"),
        F.struct(
            F.lead("source_file").over(in_order).alias("source_file"),
            F.col("at").alias("before"),
            F.lead("at").over(in_order).alias("at"),
        ).alias("next_scan"),
    )
    opened = open_port_rows(hosts_up(hosts)).select("ip", "source_file", "port", "protocol").distinct()
    port_scans = Window.partitionBy("ip", "port", "protocol").orderBy("n")
    seen = opened.join(scans, ["ip", "source_file"]).select(
        "ip", "port", "protocol", "n", "scan", "next_scan",
        F.lag("n").over(port_scans).alias("previous"), F.lead("n").over(port_scans).alias("following"),
    )
    is_new = (F.col("n") > 1) & ~F.col("previous").eqNullSafe(F.col("n") - 1)
    is_gone = F.col("next_scan.at").isNotNull() & ~F.col("following").eqNullSafe(F.col("n") + 1)
    changes = F.array(
        F.when(is_new, F.struct(F.lit("opened").alias("change"), F.col("scan").alias("scan"))),
        F.when(is_gone, F.struct(F.lit("closed").alias("change"), F.col("next_scan").alias("scan"))),
    )
    return (
        seen.select("ip", "port", "protocol", F.explode(changes).alias("c"))
        .filter(F.col("c").isNotNull())
        .select(
            "ip", "port", "protocol", "c.scan.source_file", "c.change",
            epoch_seconds_to_timestamp("c.scan.before").alias("previous_at"),
            epoch_seconds_to_timestamp("c.scan.at").alias("changed_at"),
        )
    )
