"""File readers on small hand-built uploads; every file here is made up for the test."""

from __future__ import annotations

import csv
import io
import zipfile

from scanfold.sources import files as fl

NESSUS_HEADERS = ["Plugin ID", "CVE", "Risk", "Host", "Protocol", "Port", "Name", "Description", "Solution", "Plugin Output"]


def uploads(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(p, c) for p, c in files.items()], "path string, content binary")


def brute_force_csv(text: str, path: str) -> list[tuple]:
    """Independent reading of one CSV export: the cells under the known headers, by name."""
    records = list(csv.reader(io.StringIO(text, newline="")))
    header = [h.strip().lower() for h in records[0]]
    out = []
    n = 0
    for rec in records[1:]:
        if not any(rec):
            continue
        n += 1
        cells = []
        for h in NESSUS_HEADERS:
            i = header.index(h.lower()) if h.lower() in header else None
            v = rec[i] if i is not None and i < len(rec) else ""
            cells.append(v or None)
        out.append((path, n, *cells))
    return out


NMAP = b"""<?xml version="1.0"?>
<!DOCTYPE nmaprun>
<nmaprun start="1767225600">
<host starttime="1767229200"><status state="up"/>
 <address addr="00:11:22:33:44:55" addrtype="mac"/><address addr="10.0.0.1" addrtype="ipv4"/>
 <ports><port protocol="tcp" portid="22"><state state="open"/><service name="ssh"/></port>
 <port protocol="udp" portid="53"><state state="closed"/></port></ports></host>
<host><status state="up"/><address addr="fd00::2" addrtype="ipv6"/></host>
</nmaprun>"""


NESSUS_XML = b"""<?xml version="1.0"?>
<NessusClientData_v2><Report name="r">
<ReportHost name="10.0.0.7">
 <ReportItem port="443" protocol="tcp" pluginID="10028" pluginName="TLS &amp; SSL">
  <risk_factor>High</risk_factor><description>d</description><solution></solution>
  <cve>cve-2021-1</cve><cve>CVE-2020-5 </cve><cve>CVE-2021-1</cve>
 </ReportItem>
 <ReportItem port="x" protocol="udp" pluginID="1" pluginName="n"><risk_factor>None</risk_factor></ReportItem>
</ReportHost>
<ReportHost name="empty.test"></ReportHost>
</Report></NessusClientData_v2>"""


RSAS_HTML = """<html><head><style>td {}</style></head><body>
<table><tr><td>summary</td></tr></table>
<table>
<tr><th>IP</th><th>端口</th><th>协议</th><th>漏洞名称</th><th>风险等级</th><th>漏洞说明</th><th>加固建议</th><th>CVE</th></tr>
<tr><td>10.0.0.3</td><td>80</td><td>tcp</td><td>A &amp; B</td><td>高</td><td>line1<br>line2</td><td></td><td>CVE-2020-1</td></tr>
<tr><td> 10.0.0.4 </td><td>443</td><td>tcp</td><td>C<script>var x = "</td>";</script></td><td>中</td><td>d</td><td>r</td><td></td></tr>
</table></body></html>"""

AWVS_HTML = """<html><body>
<table><tr><td>URL</td><td>http://10.0.0.5/a?q=&lt;x&gt;</td></tr><tr><td>漏洞名称</td><td>XSS</td></tr>
<tr><td> 风险 </td><td>高</td></tr><tr><td>证据</td><td>GET /a<br/>200</td></tr><tr><td>插件ID</td><td>7</td></tr></table>
<table><tr><td>Summary</td><td>none</td></tr></table>
<table><tr><td>url</td><td>https://h.test/</td></tr><tr><td>建议</td><td>patch</td></tr></table>
</body></html>"""


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def test_classify_files(spark):
    paths = [
        "file:/u/Nessus中文报告.xlsx", "file:/u/awvsreport_1.XLSX", "file:/u/漏洞报告_2.xlsx", "file:/u/开放端口.xlsx",
        "file:/u/n.xml", "file:/u/a.csv", "file:/u/s.nessus", "file:/u/awvs/r.html", "file:/u/rsas/h.htm",
        "file:/u/x/r.html", "file:/u/old.xls", "file:/u/notes.txt", "file:/u/b.zip",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r.scanner for r in fl.classify_files(df).collect()]
    assert got == [
        "catalog", "awvs", "rsas", "nmap", "nmap", "nessus", "nessus", "awvs", "rsas", "unknown", "unknown",
        "unknown", "unknown",
    ]
