"""The per-host risk stream over delivery files made up for the test, stopped and resumed."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import Row

from scanfold.streaming import host_risk, overdue

DDL = "source_file string, source_row bigint, host string, risk string, scan_time timestamp_ntz, loaded_at timestamp_ntz"


def _delivery(name, rows, loaded_at, scan_time):
    return [(name, i + 1, host, risk, scan_time, loaded_at) for i, (host, risk) in enumerate(rows)]


def test_stream_counts_distinct_records_and_resumes(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="scanfold-stream-")
    source, out, checkpoint = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    a = _delivery("a.csv", [("10.0.0.1", "High"), (" 10.0.0.1 ", "中"), ("10.0.0.2", "bogus"), ("  ", "High")],
                  datetime(2026, 3, 1), datetime(2026, 2, 28))
    b = _delivery("b.csv", [("10.0.0.2", "Critical"), ("10.0.0.3", "信息"), (None, "Low")],
                  datetime(2026, 3, 2), datetime(2026, 3, 1))
    # Scanned two months before it arrived: late by scan time, on time by delivery.
    late = _delivery("late.csv", [("10.0.0.1", "low"), ("10.0.0.4", None)], datetime(2026, 3, 3), datetime(2026, 1, 1))
    deliveries = [a, a, b, late]  # 'a' is delivered twice

    spark.createDataFrame(deliveries[0], DDL).write.mode("append").parquet(source)
    spark.createDataFrame(deliveries[1], DDL).write.mode("append").parquet(source)
    host_risk.start_host_risk_counts(spark, source, out, checkpoint, schema=DDL).awaitTermination()
    first = {r.ip: r.n_records for r in host_risk.current_counts(spark, out).collect()}
    assert first == {"10.0.0.1": 2, "10.0.0.2": 1}

    # Folder names that look like numbers, which uuids can give.
    monkeypatch.setattr(host_risk.uuid, "uuid4", lambda: SimpleNamespace(hex="123456789012" * 2))
    assert host_risk.compact_counts(spark, out) is not None
    monkeypatch.undo()
    assert {r.ip: r.n_records for r in host_risk.current_counts(spark, out).collect()} == first

    for rows in deliveries[2:]:
        spark.createDataFrame(rows, DDL).write.mode("append").parquet(source)
    host_risk.start_host_risk_counts(spark, source, out, checkpoint, schema=DDL).awaitTermination()
    got = {tuple(r)[0]: tuple(r)[1:] for r in host_risk.current_counts(spark, out).collect()}
    host_risk.compact_counts(spark, out)
    assert {tuple(r)[0]: tuple(r)[1:] for r in host_risk.current_counts(spark, out).collect()} == got

    distinct = {(f, n): (h.strip() if h else None, r) for rows in deliveries for f, n, h, r, _, _ in rows}
    rank = {"critical": 4, "high": 3, "中": 2, "low": 1, "信息": 0}
    expected = {}
    for host, risk in distinct.values():
        if not host:
            continue
        counts = expected.setdefault(host, Counter())
        counts["n"] += 1
        counts[rank.get((risk or "").lower())] += 1
    assert got == {
        h: (c["n"], c[4], c[3], c[2], c[1], c[0], c[None]) for h, c in expected.items()
    }


def test_copies_in_later_micro_batches_count_once(spark):
    base = tempfile.mkdtemp(prefix="scanfold-stream-")
    source, out, checkpoint = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    # Deliveries made up for the test; the second is an exact copy of the first.
    first = _delivery("a.csv", [("10.0.0.1", "High"), ("10.0.0.1", "Low")], datetime(2026, 3, 1), datetime(2026, 3, 1))
    later = _delivery("b.csv", [("10.0.0.1", "中")], datetime(2026, 3, 1, 6), datetime(2026, 3, 1))
    for rows in (first, first, later):
        spark.createDataFrame(rows, DDL).coalesce(1).write.mode("append").parquet(source)
    query = host_risk.start_host_risk_counts(spark, source, out, checkpoint, schema=DDL, files_per_batch=1)
    query.awaitTermination()
    assert query.lastProgress is not None and query.lastProgress["batchId"] >= 2
    got = {tuple(r)[0]: tuple(r)[1:] for r in host_risk.current_counts(spark, out).collect()}
    assert got == {"10.0.0.1": (3, 0, 1, 1, 1, 0, 0)}


class _State(dict):
    """A map kept in memory that counts how often it is read as a whole."""

    reads = 0
    updateValue, removeKey, containsKey = dict.__setitem__, dict.__delitem__, dict.__contains__

    def iterator(self):
        self.reads += 1
        return iter(list(self.items()))


def test_open_findings_are_read_once_per_call():
    # One host with a new critical finding every day; only the even ones are seen again by its last scan.
    event = Row("ip", "port", "protocol", "vuln_name", "critical", "loaded", "scanned")
    day = overdue.DAY
    host, processor = [(0,)], overdue.OverdueFindings(days=14)
    processor.open, processor.settled = _State(), _State()
    processor.scanned = SimpleNamespace(get=lambda: host[-1], update=host.append)
    processor.handle = SimpleNamespace(registerTimer=lambda at: None)
    first = [event("h", n, "TCP", "flaw", True, n * day, n * day) for n in range(10)]
    again = [event("h", n, "TCP", "flaw", True, 10 * day, 10 * day) for n in range(0, 10, 2)]
    last = [event("h", None, None, None, False, 40 * day, 40 * day)]
    reports = list(processor.handleInputRows(("h",), iter(first + again), None))
    reports += processor.handleInputRows(("h",), iter(last), None)
    assert [(r.port, r.due, r.seen) for r in reports] == [(n, (n + 14) * day, 10 * day) for n in range(0, 10, 2)]
    assert processor.open.reads == 2 and not processor.open and len(processor.settled) == 10
