"""Uploads made up for the test, ingested as a stream that stops and resumes."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from scanfold.streaming import upload_receipts as receipts

NESSUS = (
    '<A><Report><ReportHost name="h"><HostProperties><tag name="HOST_END">Mon Jan  5 10:00:00 2026</tag></HostProperties>'
    '<ReportItem port="1" pluginID="1" pluginName="x"><risk_factor>High</risk_factor></ReportItem>'
    '<ReportItem port="2" pluginID="2" pluginName="y"><risk_factor>Low</risk_factor></ReportItem></ReportHost></Report></A>'
).encode()


def bundle(**members: bytes) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return packed.getvalue()


def test_each_upload_is_ingested_once_and_has_a_receipt(spark, tmp_path):
    source, store = str(tmp_path / "arrived"), str(tmp_path / "store")
    deliveries = [
        [("file:/u/a.nessus", NESSUS), ("file:/u/broken.zip", b"no archive")],
        [("file:/u/b.zip", bundle(scan_nessus=NESSUS, notes_txt=b"text"))],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, receipts.UPLOADS_DDL).write.mode("append").parquet(source)
        for _ in range(2):  # a second start finds nothing new
            receipts.start_upload_receipts(spark, source, store).awaitTermination()
    got = {tuple(r) for r in receipts.receipts(spark, store).collect()}
    assert got == {("file:/u/a.nessus", 1, 0, 2, 1), ("file:/u/broken.zip", 1, 1, 0, 0), ("file:/u/b.zip", 3, 1, 2, 1)}
    found = receipts.findings(spark, store).collect()
    assert len(found) == 4 and {r.scan_time for r in found} == {datetime(2026, 1, 5, 10)}
