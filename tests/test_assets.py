"""Machines across scanners, port changes and scan trends, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from scanfold.operators import findings, ports

DAY = [datetime(2026, 1, d) for d in range(1, 9)]
NMAP_DDL = (
    "source_file string, host_index int, starttime bigint, status string, "
    "address array<struct<addr: string, addrtype: string>>, hostnames array<string>, "
    "ports array<struct<protocol: string, portid: int, state: string, reason: string, service: string, product: string>>"
)
NESSUS_DDL = "ip string, risk_rank int, scan_time timestamp_ntz, cves array<string>"


def scan(file, start, open_ports, status="up", ip="10.0.0.1", names=()):
    found = [("tcp", p, "open", None, None, None) for p in open_ports]
    return (file, 0, start, status, [("aa:bb", "mac"), (ip, "ipv4")], list(names), found)


def test_port_changes_follow_the_scans_of_a_host(spark):
    scans = [
        scan("a", 100, [22, 80]),
        scan("b", 200, [22]),
        scan("c", 300, [22, 80, 443], status=" UP "),
        scan("down", 250, [9999], status="down"),
        scan("untimed", None, [8888]),
        scan("other", 100, [25], ip="10.0.0.2"),
    ]
    got = {(r.ip, r.port, r.source_file, r.change) for r in ports.port_changes(spark.createDataFrame(scans, NMAP_DDL)).collect()}
    assert got == {
        ("10.0.0.1", 80, "b", "closed"), ("10.0.0.1", 80, "c", "opened"), ("10.0.0.1", 443, "c", "opened"),
    }


def test_a_clean_rescan_shows_zero_findings(spark):
    rows = [
        ("a", DAY[0], None, 80, "TCP", "x", 3), ("b", DAY[1], None, 80, "TCP", "x", 3), ("b", DAY[1], "h", 80, "TCP", "y", 2),
        ("c", DAY[2], "h", 80, "TCP", "y", 1), ("untimed", None, "h", 80, "TCP", "y", 4),
    ]
    ddl = "source_file string, scan_time timestamp_ntz, ip string, port int, protocol string, vuln_name string, risk_rank int"
    got = sorted(tuple(r) for r in findings.scan_delta(spark.createDataFrame(rows, ddl)).collect())
    assert got == [("a", DAY[0], 1, 1, 0), ("b", DAY[1], 2, 1, 1), ("c", DAY[2], 0, 0, 0)]
