"""One consolidation run over a small upload folder made up for the test."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import warnings
import zipfile
from collections import Counter

from scanfold.operators import normalize as nz
from scanfold.plans import uploads
from scanfold.sinks.workbooks import workbook_bytes, write_file_atomically
from tests.test_readers import AWVS_HTML, NMAP, RSAS_HTML

HEADERS = ["Plugin ID", "CVE", "Risk", "Host", "Protocol", "Port", "Name", "Description", "Solution", "Plugin Output"]


def _csv(rows) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(HEADERS)
    w.writerows(rows)
    return buf.getvalue()


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _upload_folder(spark):
    plain = _csv(
        [
            ["10028", "CVE-2021-1", "High", "10.0.0.1", "tcp", "443", "TLS", "", "", ""],
            ["10029", "", "Low", "10.0.0.1", "tcp", "80", "HTTP", "", "", ""],
            ["10030", "", " 中 ", "10.0.0.2", "udp", "53/udp", "DNS", "", "", ""],
        ]
    ).encode("utf-8")
    gbk = _csv([["1", "", "严重", "10.0.0.3", "tcp", "22", "弱口令", "", "", ""]]).encode("gbk")
    bundle = _zip({"nessus/gbk.csv": gbk, "nmap/b.xml": NMAP, "readme.txt": b"hi", "../escape.csv": b"x"})
    broken = _zip({"a.csv": b"y" * 500})
    files = {
        "file:/up/d1/scan.csv": plain,
        "file:/up/d1/bundle.zip": bundle,
        "file:/up/d1/rsas/host.html": RSAS_HTML.encode("utf-8"),
        "file:/up/d1/awvs/report.html": AWVS_HTML.encode("utf-8"),
        "file:/up/d1/old.xls": b"\xd0\xcf\x11\xe0",
        "file:/up/d1/broken.zip": broken[: len(broken) // 2],
        "file:/up/d1/empty.csv": b"",
        "file:/up/d1/other.csv": b"foo,bar\r\n1,2\r\n",
    }
    return spark.createDataFrame(list(files.items()), "path string, content binary")


def test_uploaded_catalog_headers_threshold_and_scan_times_reach_the_report(spark):
    # Made-up exports: one .nessus scan, its plugin mapping, and an RSAS sheet with headers of its own.
    nessus = (
        '<NessusClientData_v2><Report name="r"><ReportHost name="10.0.0.1"><HostProperties>'
        '<tag name="HOST_END">Mon Jan 5 10:00:00 2026</tag></HostProperties>'
        '<ReportItem port="443" protocol="tcp" pluginID="7" pluginName="TLS" severity="3"><risk_factor>High</risk_factor></ReportItem>'
        '<ReportItem port="80" protocol="tcp" pluginID="8" pluginName="HTTP" severity="2"><risk_factor>Medium</risk_factor></ReportItem>'
        "</ReportHost></Report></NessusClientData_v2>"
    )
    mapping = workbook_bytes(["插件ID", "漏洞名称", "漏洞说明", "加固建议"], [("7", "弱加密", "from the upload", "update")])
    sheet = workbook_bytes(["目标", "漏洞名称", "风险等级"], [("10.0.0.9", "old shell", "高危"), ("10.0.0.8", "banner", "中危")])
    files = {"file:/up/a.nessus": nessus.encode(), "file:/up/Nessus中文报告.xlsx": mapping, "file:/up/rsas/漏洞报告.xlsx": sheet}
    upload = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    catalog = spark.createDataFrame(
        [(1, "7", "TLS", "from the catalog", "none", "CVE-2020-0001")],
        "source_row long, plugin_id string, vuln_name string, description string, remediation string, cve string",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="scanfold-consolidate-"), "run")
    run = uploads.consolidate(spark, upload, catalog, out, min_risk="High", headers={"ip": ("目标",)})
    paths = {r.table: r.path for r in run.collect()}
    rows = [tuple(r) for r in spark.read.parquet(paths["report"]).orderBy("seq").collect()]
    assert [(r[0], r[1], r[2], r[4], r[5]) for r in rows] == [
        ("1", "10.0.0.1", "443", "TLS", "高"), ("2", "10.0.0.9", "N/A", "old shell", "高")
    ]
    assert rows[0][6:9] == ("from the upload", "update", "N/A")
    assert rows[0][11:] == ("2026-01-05 10:00:00", "2026-01-05 10:00:00") and rows[1][11:] == ("N/A", "N/A")
    assert spark.read.parquet(paths["medium_high"]).count() == 2


def test_enrichment_can_prefer_the_catalog(spark):
    findings = spark.createDataFrame(
        [("f", 2, "7.0", "own", "own text", " ", "cve-2020-0002"), ("f", 3, "9", "own", None, None, None)],
        "source_file string, source_row long, plugin_id string, name string, description string, solution string, cve string",
    )
    catalog = spark.createDataFrame(
        [(2, "7", "later", "x", "x", ""), (1, " 7", "theirs", "their text", "advice", "CVE-2020-0001")],
        "source_row long, plugin_id string, vuln_name string, description string, remediation string, cve string",
    )
    both = ["CVE-2020-0001", "CVE-2020-0002"]
    for prefer, name, text in (("finding", "own", "own text"), ("catalog", "theirs", "their text")):
        rows = sorted(tuple(r) for r in nz.enrich_plugins(findings, catalog, prefer).collect())
        assert rows == [("f", 2, "7", name, text, "advice", both, True), ("f", 3, "9", "own", None, None, [], False)]


def test_a_written_file_leaves_no_temporary_one(tmp_path):
    write_file_atomically(str(tmp_path), "a.xlsx", b"1")
    write_file_atomically(str(tmp_path), "a.xlsx", b"2")
    assert [(p.name, p.read_bytes()) for p in tmp_path.iterdir()] == [("a.xlsx", b"2")]


def test_bundle_members_of_one_name_keep_their_own_records(spark, tmp_path):
    # Uploads made up for the test: one bundle holds two workbooks and two CSV files of the same names.
    def members() -> bytes:
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as zf, warnings.catch_warnings():
            warnings.simplefilter("ignore")
            for i in (1, 2):
                rows = [(f"http://h{i}.test/{k}", "N/A", "High") for k in range(i)]
                zf.writestr("AwvsReport.xlsx", workbook_bytes(["URL", "漏洞名称", "风险"], rows))
                zf.writestr("scan.csv", _csv([["1", "", "High", f"10.0.0.{i}", "tcp", "1", "A", "", "", ""]] * (i + 2)))
        return packed.getvalue()

    files = spark.createDataFrame([("file:/up/two.zip", members())], "path string, content binary")
    tables = uploads.ingest(spark, files, str(tmp_path / "run"))
    found = uploads.upload_findings_table(tables).collect()
    assert sorted(r.url for r in found if r.scanner == "awvs") == ["http://h1.test/0", "http://h2.test/0", "http://h2.test/1"]
    assert {r.vuln_name for r in found if r.scanner == "awvs"} == {"N/A"}
    assert Counter(r.ip for r in found if r.scanner == "nessus") == {"10.0.0.1": 3, "10.0.0.2": 4}
    assert {r.source_file for r in found} == {"file:/up/two.zip!AwvsReport.xlsx", "file:/up/two.zip!scan.csv"}
    audit = sorted((r.source_file.partition("!")[2], r.n_rows) for r in tables["audit"].collect())
    assert audit == [("", 0), ("AwvsReport.xlsx", 1), ("AwvsReport.xlsx", 2), ("scan.csv", 3), ("scan.csv", 4)]
