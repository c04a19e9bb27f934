"""Laws the jobs keep whatever the data or its partitioning: numbering, thresholds, estimates."""

from __future__ import annotations

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from scanfold.operators import findings as fo
from scanfold.operators import numbering
from scanfold.plans import findings_jobs, ports_jobs
from tests.conftest import tables_dir

ROWS_DDL = (
    "scanner string, source_file string, sheet string, source_row bigint, ip string, port int, "
    "vuln_name string, risk_rank int"
)


def _report_rows(n: int, seed: int) -> list[tuple]:
    """Report rows made up for the test, with a hot host, host names, IPv6 and nulls."""
    rnd = random.Random(seed)
    hosts = ["172.16.0.10"] * 6 + ["10.0.0.2", "10.0.0.10", "9.255.0.1", "host.test", "fd00::1", None]
    rows = []
    for i in range(n):
        rows.append(
            (
                rnd.choice(["nessus", "rsas", "awvs"]),
                f"f{rnd.randint(0, 3)}",
                rnd.choice([None, "Sheet1"]),
                i % 7,
                rnd.choice(hosts),
                rnd.choice([None, 22, 80, 443]),
                rnd.choice([None, "A", "B", "中"]),
                rnd.choice([2, 3, 4]),
            )
        )
    return rows


def _brute_force_order(r: tuple):
    scanner, source_file, sheet, source_row, ip, port, vuln_name, rank = r
    try:
        v4 = int(ipaddress.IPv4Address(ip)) if ip is not None else None
    except ValueError:
        v4 = None
    return (
        -rank,
        ip is None,
        v4 is None,
        v4 or 0,
        ip or "",
        port is None,
        port or 0,
        vuln_name is None,
        vuln_name or "",
        source_file,
        sheet is None,
        sheet or "",
        source_row,
        scanner,
    )


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_numbering_is_gapless_and_independent_of_partitioning(spark, partitions):
    rows = _report_rows(400, seed=7)
    df = spark.createDataFrame(rows, ROWS_DDL).repartition(partitions)
    got = numbering.number_rows(df, numbering.medium_high_order()).collect()
    assert sorted(r.seq for r in got) == list(range(1, len(rows) + 1))
    by_seq = [tuple(r)[:-1] for r in sorted(got, key=lambda r: r.seq)]
    assert [_brute_force_order(r) for r in by_seq] == sorted(_brute_force_order(r) for r in rows)


def test_higher_threshold_never_adds_rows(spark):
    where = tables_dir("odd")
    counts = [findings_jobs.filter_min_risk(spark, where, level).count() for level in ("信息", "低", "中", "高", "严重")]
    assert counts == sorted(counts, reverse=True)
    assert findings_jobs.filter_min_risk(spark, where, " high ").count() == counts[3]
    with pytest.raises(ValueError):
        findings_jobs.filter_min_risk(spark, where, "severe")


def test_host_estimates_are_close_and_small_counts_exact(spark):
    rows = []
    for plugin, n_hosts in (("1", 1), ("2", 37), ("3", 100), ("4", 5000), ("5", 20000)):
        rows += [(plugin, f"10.{h // 65536}.{h // 256 % 256}.{h % 256}") for h in range(n_hosts)]
        rows += [(plugin, "10.0.0.0")] * 3
    rows += [(" 6.0", " "), ("6", None)]
    df = spark.createDataFrame(rows, "plugin_id string, host string")
    got = {r.plugin_id: (r.n_rows, r.n_hosts) for r in fo.approx_hosts_per_plugin(df).collect()}
    assert got["1"] == (4, 1) and got["2"] == (40, 37) and got["3"] == (103, 100)
    assert abs(got["4"][1] - 5000) <= 0.05 * 5000
    assert abs(got["5"][1] - 20000) <= 0.05 * 20000
    assert got["6"] == (2, 0)


def test_enrichment_keeps_row_count(spark):
    where = tables_dir("odd")
    n = spark.read.parquet(f"{where}/nessus_findings.parquet").count()
    assert findings_jobs.enrich_plugins(spark, where).count() == n
    assert findings_jobs.nessus_table(spark, where).count() == n


def test_summaries_add_up(spark):
    where = tables_dir("odd")
    union = findings_jobs.union_table(spark, where)
    hosts = findings_jobs.host_summary(spark, where)
    total = hosts.agg(F.sum("n_findings")).first()[0]
    assert total == union.filter(F.col("ip").isNotNull()).count()
    bad = hosts.filter(F.col("n_findings") < F.col("n_critical") + F.col("n_high") + F.col("n_medium") + F.col("n_low"))
    assert bad.count() == 0


def test_open_scans_never_exceed_host_scans(spark):
    for folder in ("odd", "sf0.01"):
        rows = ports_jobs.port_persistence(spark, tables_dir(folder))
        assert rows.filter(F.col("n_open") > F.col("n_scans")).count() == 0
        assert rows.filter((F.col("n_scans") < 2) & (F.col("status") != "undetermined")).count() == 0


def test_report_fields_complete_and_times_from_history(spark):
    from collections import Counter

    from scanfold.operators.reports import REPORT_FIELDS

    where = tables_dir("odd")
    report = findings_jobs.to_report(spark, where)
    assert report.columns == [en for en, _ in REPORT_FIELDS]
    rows = report.collect()
    assert len(rows) == findings_jobs.union_table(spark, where).count()
    assert sorted(int(r.seq) for r in rows) == list(range(1, len(rows) + 1))
    assert all(v is not None for r in rows for v in r)

    none = F.lit(None).cast("string")
    records = (
        findings_jobs.nessus_table(spark, where, with_catalog=False)
        .select("ip", "port", "protocol", none.alias("url"), "vuln_name", "scan_time")
        .unionByName(
            findings_jobs.rsas_table(spark, where).select(
                "ip", "port", "protocol", none.alias("url"), "vuln_name",
                F.lit(None).cast("timestamp_ntz").alias("scan_time"),
            )
        )
        .unionByName(
            findings_jobs.awvs_table(spark, where).select(
                F.col("host").alias("ip"), "port", none.alias("protocol"), "url", "vuln_name", "scan_time"
            )
        )
        .collect()
    )
    spans = {}
    for r in records:
        key = (r.ip, r.port, r.protocol, r.url, r.vuln_name)
        if r.scan_time is not None:
            lo, hi = spans.get(key, (r.scan_time, r.scan_time))
            spans[key] = (min(lo, r.scan_time), max(hi, r.scan_time))

    def shown(key):
        if key not in spans:
            return ("N/A", "N/A")
        return tuple(t.strftime("%Y-%m-%d %H:%M:%S") for t in spans[key])

    expected = Counter(shown((r.ip, r.port, r.protocol, r.url, r.vuln_name)) for r in records)
    assert Counter((r.first_seen, r.last_seen) for r in rows) == expected


def test_numbering_a_large_group_of_copies(spark):
    hot = ("nessus", "f0", None, 1, "172.16.0.10", 443, "A", 3)
    rows = [hot] * 2500 + _report_rows(300, seed=11)
    df = spark.createDataFrame(rows, ROWS_DDL).repartition(5)
    got = numbering.number_rows(df, numbering.medium_high_order()).collect()
    assert sorted(r.seq for r in got) == list(range(1, len(rows) + 1))
    hot_seqs = sorted(r.seq for r in got if tuple(r)[:-1] == hot)
    assert len(hot_seqs) == 2500 and hot_seqs[-1] - hot_seqs[0] == 2499
    by_seq = [tuple(r)[:-1] for r in sorted(got, key=lambda r: r.seq)]
    assert [_brute_force_order(r) for r in by_seq] == sorted(_brute_force_order(r) for r in rows)


def test_texts_do_not_travel_for_the_order(spark):
    # A long text column, made up for the test, is shuffled at most once: to join the numbers.
    df = spark.range(3000).select("id", F.concat(F.repeat(F.lit("text "), 50), F.col("id")).alias("evidence"))

    def counted(rows):
        return rows.join(rows.groupBy((F.col("id") % 7).alias("_m")).agg(F.count("*").alias("n")), F.col("id") % 7 == F.col("_m")).drop("_m")

    numbered = numbering.number_rows(df, [(F.col("id"), "desc")], derive=counted)
    assert numbered.columns == ["id", "evidence", "n", "seq"]
    assert all(r.seq == 3000 - r.id and r.n in (428, 429) for r in numbered.collect())
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert sum("evidence" in line and "Relation" in line for line in plan.splitlines()) == 1


def test_unmapped_workbook_files_are_reported(spark):
    from scanfold.operators import normalize as nz

    # Header rows made up for the test: one template nobody knows, one known, one with a BOM.
    cells = spark.createDataFrame(
        [
            ("f/unknown.xlsx", "S", 1, 0, "Foo", "Foo"), ("f/unknown.xlsx", "S", 2, 0, "Foo", "x"),
            ("f/known.xlsx", "S", 1, 0, " IP ", " IP "), ("f/known.xlsx", "S", 2, 0, " IP ", "10.0.0.1"),
            ("f/bom.xlsx", "S", 1, 0, "\ufeffIP地址", "\ufeffIP地址"),
        ],
        "source_file string, sheet string, source_row bigint, col_index int, header string, value string",
    )
    assert [r.source_file for r in nz.unmapped_files(cells).collect()] == ["f/unknown.xlsx"]
    wide = {r.source_file: r for r in nz.resolve_columns(cells).collect()}
    assert wide["f/known.xlsx"].ip == "10.0.0.1" and wide["f/known.xlsx"].mapped == 1
    assert wide["f/unknown.xlsx"].mapped == 0


def test_redaction_rules_and_report_language(spark):
    from scanfold.operators import reports

    # A made-up hand-off row holding an address and a mail address.
    df = spark.createDataFrame([("mail admin@corp.test from 10.1.2.3", None)], "evidence string, url string")
    rules = (*reports.DEFAULT_REDACTIONS, (r"[\w.]+@[\w.]+", "***@***"))
    got = reports.redact(df, ["evidence", "url"], rules).first()
    assert (got.evidence, got.url) == ("mail ***@*** from 10.1.*.*", None)

    row = spark.createDataFrame(
        [(1, "10.0.0.1", 443, "TCP", "TLS", 3, None, None, [], None, "nessus:a.csv", None)],
        "seq long, ip string, port int, protocol string, vuln_name string, risk_rank int, description string, "
        "remediation string, cves array<string>, evidence string, source string, scan_time timestamp_ntz",
    )
    zh = reports.to_report(row, lang="zh")
    assert zh.columns == [z for _, z in reports.REPORT_FIELDS]
    assert tuple(zh.first()) == (
        "1", "10.0.0.1", "443", "TCP", "TLS", "高", "N/A", "N/A", "N/A", "N/A", "nessus:a.csv", "N/A", "N/A",
    )


def test_merges_by_other_keys(spark):
    where = tables_dir("odd")
    web = findings_jobs.awvs_table(spark, where)
    by_host = fo.merge_by_url(web, keys=("host",))
    assert by_host.columns[:2] == ["host", "vuln_name"]
    total = web.filter(F.col("host").isNotNull()).count()
    assert by_host.agg(F.sum("n_records")).first()[0] == total
    history = fo.finding_history(web, keys=("host",))
    assert history.count() == web.filter(F.col("url").isNotNull()).select("host").distinct().count()
