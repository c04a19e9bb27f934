"""Findings against other scans, networks and each other, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from scanfold.operators import issues, networks, timelines
from scanfold.streaming import overdue

DAY0 = datetime(2026, 1, 1)


def day(n: float | None) -> datetime | None:
    return None if n is None else DAY0 + timedelta(days=n)


FINDINGS = "source_file string, source_row bigint, ip string, port int, protocol string, plugin_id string, vuln_name string, risk_rank int, scan_time timestamp_ntz"


def findings(spark, rows):
    """Rows of (ip, port, plugin, rank, day of the scan)."""
    return spark.createDataFrame([(f"f{d}", i, ip, port, "TCP", plugin, "x", rank, day(d)) for i, (ip, port, plugin, rank, d) in enumerate(rows)], FINDINGS)


def test_a_finding_takes_the_last_port_scan_before_it(spark):
    def host(file, at, ip, port, state="open", status="up"):
        return (file, 0, None if at is None else int((day(at) - datetime(1970, 1, 1)).total_seconds()), status, [(ip, "ipv4")], [("tcp", port, state, None)])

    hosts = spark.createDataFrame(
        [host("a", 1, "h", 80), host("b", 3, "h", 80, "closed"), host("c", 3, "h", 80), host("late", 9, "h", 81), host("down", 4, "h", 80, status="down"),
         host("untimed", None, "h", 80)],
        "source_file string, host_index int, starttime bigint, status string, address array<struct<addr string, addrtype string>>, "
        "ports array<struct<protocol string, portid int, state string, service string>>",
    )
    rows = [("h", 80, "1", 2, 0.5), ("h", 80, "1", 2, 2), ("h", 81, "1", 2, 3), ("h", 80, "1", 2, 5), ("h", 80, "1", 2, None), ("other", 80, "1", 2, 5), ("h", 0, "1", 2, 5)]
    got = {r.source_row: (r.nmap_file, r.nmap_time, r.port_open) for r in timelines.finding_port_state(findings(spark, rows), hosts).collect()}
    none = (None, None, None)
    # Scans "b" and "c" are of one time; the later one by file counts.
    assert got == {0: none, 1: ("a", day(1), True), 2: ("c", day(3), False), 3: ("c", day(3), True), 4: none, 5: none}


def test_time_to_fix_runs_to_the_first_scan_without_the_finding(spark):
    rows = [("h", 1, "A", 3, 1), ("h", 1, "A", 3, 1), ("h", 1, "A", 3, 2), ("h", 9, "Z", 0, 4.5), ("h", 9, "Z", 0, 6), ("h", 2, "A", 2, 6), ("g", 1, "A", 2, 1), ("g", 1, "B", 1, 2)]
    got = {r.plugin_id: tuple(r)[1:] for r in timelines.time_to_fix(findings(spark, rows)).collect()}
    assert got == {"A": (2, 1, 1.0, 3.5)}


def test_a_block_is_not_named_for_one_bad_host(spark):
    rows = [("10.0.0.1", 4)] * 50 + [(f"10.1.{i}.7", 2) for i in range(50)] + [("10.0.0.01", 4), ("host", 4), (None, 4)]
    got = {tuple(r) for r in networks.subnet_exposure(spark.createDataFrame(rows, "ip string, risk_rank int"), min_percent=10).collect()}
    assert got == {("10.0.0.1/32", 50, 50, 1, 4), ("10.1.0.0/16", 50, 50, 50, 2)}


def test_issues_follow_chains_of_names_and_cves(spark):
    ddl = "ip string, port int, vuln_name string, risk_rank int, cves array<string>"
    chain = [("h", i, f"n{i}", 2, [f"C{i}", f"C{i + 1}"]) for i in range(20)]
    nessus = spark.createDataFrame([*chain, ("g", 1, "n0", 3, []), ("g", 1, "n0", 3, []), ("h", 7, None, 4, []), ("h", 7, "low", 1, ["C0"])], ddl)
    rsas = spark.createDataFrame([("h", None, None, 4, ["C20"]), ("h", 5, "alone", 2, [])], ddl)
    got = {(r.ip, r.vuln_names[0]): r for r in issues.host_issues(nessus, rsas).collect()}
    assert set(got) == {("h", "n0"), ("g", "n0"), ("h", "alone")}
    long = got["h", "n0"]
    assert (long.n_findings, long.max_rank, long.scanners, len(long.cves), long.ports) == (21, 4, ["nessus", "rsas"], 21, list(range(20)))
    assert got["g", "n0"].n_findings == 2 and got["h", "alone"].cves == []


def test_no_similar_pair_of_names_is_missed(spark):
    draw = random.Random(3)
    base = ["Apache HTTP 路径遍历 overflow", "Weak TLS cipher in server", "aaaaaaa", "x", "!!", "Straße Ünsicher 2.0"]
    names = {"".join(c for c in draw.choice(base) if draw.random() > 0.04) + draw.choice(["", " 1.2", "!", "s"]) for _ in range(150)} | set(base)
    table = spark.createDataFrame([(n, s) for n in names for s in ("nessus", "awvs")] + [(None, "rsas")], "vuln_name string, scanner string")

    def pairs(name):
        plain = "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())
        return {plain[i : i + 2] for i in range(len(plain) - 1)}

    want = {(a, b) for a in names for b in names if a < b and pairs(a) and 5 * len(pairs(a) & pairs(b)) >= 4 * len(pairs(a) | pairs(b))}
    found = issues.similar_names(table).collect()
    assert {(r.name_a, r.name_b) for r in found} == want and len(found) == len(want) > 100
    assert all(r.scanners_a == r.scanners_b == ["awvs", "nessus"] for r in found)


RECORDS = "host string, port string, protocol string, name string, risk string, scan_time timestamp_ntz, loaded_at timestamp_ntz"


@pytest.mark.parametrize("restarts", [True, False])
def test_overdue_findings_are_reported_once(spark, tmp_path, restarts):
    def row(host, name, risk, scanned, loaded):
        return (host, "80", "tcp", name, risk, day(scanned), day(loaded))

    deliveries = [
        [row("a", "open", "Critical", 0, 1), row("a", "open", "Critical", 0, 1), row("b", "fixed", "严重", 0, 1), row("c", "untimed", "Critical", None, 1), row("d", "high", "High", 0, 1)],
        [row("b", "other", "Low", 5, 6), row("a", "open", "Critical", 4, 6), row("e", "young", "Critical", 5, 6)],
        # A clean scan of "a" arrives when its finding has run out already.
        [row("a", "other", "Low", 8, 15.5), row("z", "other", "Low", 8, 15.5)],
        [row("a", "open", "Critical", 16, 17)],
    ]
    where = [str(tmp_path / p) for p in ("in", "out", "progress")]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(where[0])
        if restarts or i == 3:
            overdue.start_overdue_findings(spark, *where, RECORDS, files_per_batch=1).awaitTermination()
    got = {tuple(r) for r in overdue.reported_findings(spark, where[1]).collect()}
    assert got == {("a", 80, "TCP", "open", day(1), day(15), day(4)), ("c", 80, "TCP", "untimed", day(1), day(15), None)}
    assert overdue.reported_findings(spark, where[1]).count() == 2
