"""Reports with headers of their own: what they hold, and reading them under those headers."""

from __future__ import annotations

import csv
import io

from scanfold.plans import uploads
from scanfold.sinks.workbooks import workbook_bytes

# Exports made up for the tests, as a branch office might write them.
ISSUES = "Asset,Issue,Level,Owner\r\n10.0.0.1,Acme VPN 2.1 Weak Cipher,High,ann\r\n10.0.0.2,\"Acme VPN 3 Weak Cipher\",low,N/A\r\nprinter,\"odd\r\nname\",?,\r\n"


def _files(spark):
    sheet = workbook_bytes(["地址", "端口", " 备注 "], [("10.0.0.1", "80", "443"), ("fe80::1", "22", "N/A"), ("", "1", "8080")])
    files = [("file:/up/a.csv", ISSUES.encode()), ("file:/up/b.csv", ISSUES.encode()), ("file:/up/开放端口.xlsx", sheet), ("file:/up/c.csv", b"\xff\xff"), ("file:/up/d.csv", b"")]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


def test_fields_are_suggested_for_unfamiliar_headers(spark, tmp_path):
    names = spark.createDataFrame([("acme vpn 1.0.7 weak cipher",), ("acme vpn 9 weak cipher",), (None,)], "name string")
    found = uploads.unfamiliar_columns(_files(spark), names, str(tmp_path / "run")).collect()
    assert sorted((r.scanner, r.header, r.n_files, r.n_cells, r.field, r.share and round(r.share, 2)) for r in found) == [
        ("nessus", "asset", 2, 6, "ip", 0.67),
        ("nessus", "issue", 2, 6, "vuln_name", 0.67),
        ("nessus", "level", 2, 6, "risk", 0.67),
        ("nessus", "owner", 2, 2, None, None),
        ("nmap", "地址", 1, 2, "ip", 1.0),
        ("nmap", "备注", 1, 2, "port", 1.0),
    ]


def test_files_are_read_under_further_headers(spark, tmp_path):
    headers = {"ip": ("Asset", "地址"), "vuln_name": ("Title", "Issue"), "risk": ("level",)}
    tables = uploads.ingest(spark, _files(spark), str(tmp_path / "run"), headers)
    found = [(r.ip, r.vuln_name, r.risk_rank) for r in uploads.upload_findings_table(tables).collect()]
    assert sorted(found) == sorted(2 * [("10.0.0.1", "Acme VPN 2.1 Weak Cipher", 3), ("10.0.0.2", "Acme VPN 3 Weak Cipher", 1), ("printer", "odd\r\nname", None)])
    assert {r.status for r in tables["audit"].collect() if r.source_file in ("file:/up/a.csv", "file:/up/b.csv")} == {"ok"}
    ports = uploads.port_rows(tables, headers).filter("ip is not null").collect()
    assert sorted((r.ip, r.port) for r in ports) == [("10.0.0.1", 80), ("fe80::1", 22)]
