"""Critical findings that were not fixed in time, reported from a stream of Nessus deliveries.

A finding has to be gone from its host's scans some days after it was first
delivered. The stream keeps, per host, the open findings and the host's latest
scan, and sets a timer for the day each finding runs out. When deliveries have
passed that day, the finding is settled once: it is reported unless the host was
scanned later than the finding was last seen. What arrives afterwards changes
nothing.

Rows are combined within each task before they reach the state, so a host that
holds a large share of the rows costs one row per finding and delivery there.
Reports go to Spark's file sink, which together with the checkpoint writes each
of them exactly once, whatever the batches and restarts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from scanfold.functions import blank_to_null, normalize_protocol, parse_port, risk_rank
from scanfold.functions.risk import CRITICAL
from scanfold.storage import read_store

DAY = 86_400_000_000
# Deliveries of one time may come in several micro-batches: their rows are not late yet, and
# timers are set earlier by as much. In microseconds, like all times in the state.
SLACK = 1_000_000
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

EVENTS_DDL = "ip string, port int, protocol string, vuln_name string, critical boolean, loaded bigint, scanned bigint"
OVERDUE_DDL = "ip string, port int, protocol string, vuln_name string, reported bigint, due bigint, seen bigint"
OVERDUE = Row(*[column.split()[0] for column in OVERDUE_DDL.split(", ")])
REPORTS_DDL = "ip string, port int, protocol string, vuln_name string, reported_at timestamp_ntz, due_at timestamp_ntz, last_seen timestamp_ntz"
_EPOCH = "1970-01-01 00:00:00"


def _micros(time: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(time))


def _time(micros: str) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit(_EPOCH).cast("timestamp_ntz"))


def delivery_events(records: DataFrame) -> DataFrame:
    """Raw Nessus rows as one row per host, delivery and critical finding with its latest scan.

    Other findings only tell that their host was scanned, and share one row.
    """
    critical = F.coalesce(risk_rank("risk") == CRITICAL, F.lit(False))
    identity = [parse_port("port").alias("port"), normalize_protocol("protocol").alias("protocol"), blank_to_null("name").alias("vuln_name")]
    rows = records.select(
        blank_to_null("host").alias("ip"), *identity, critical.alias("critical"), _micros("loaded_at").alias("loaded"), _micros("scan_time").alias("scanned")
    ).filter("ip is not null and loaded is not null")
    rows = rows.withColumns({c: F.when(F.col("critical"), F.col(c)) for c in ("port", "protocol", "vuln_name")})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.schema.names[:-1]
            yield from pa.Table.from_batches([batch]).group_by(keys).aggregate([("scanned", "max")]).rename_columns([*keys, "scanned"]).to_batches()

    return rows.mapInArrow(combine, EVENTS_DDL)


def _later(a: int | None, b: int | None) -> int | None:
    return b if a is None or b is not None and b > a else a


class OverdueFindings(StatefulProcessor):
    """Settles each finding of a host once, as soon as all deliveries up to its last day are known.

    A host's open findings are read once per call and settled in memory, in the
    order in which they run out; only those that changed are written back.
    """

    def __init__(self, days: int) -> None:
        self.allowed = days * DAY

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        identity = "port int, protocol string, vuln_name string"
        # Open findings: when first delivered and last seen; settled ones stay known.
        self.open = handle.getMapState("open", identity, "reported bigint, seen bigint")
        self.settled = handle.getMapState("settled", identity, "due bigint")
        # One value per host that was ever delivered.
        self.scanned = handle.getValueState("scanned", "at bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        known = self.scanned.get()
        latest = known[0] if known else None
        stored = {tuple(f): tuple(times) for f, times in self.open.iterator()} if known else {}
        found, settled = dict(stored), {}
        # The first to be delivered is the first to run out; the number spares comparing findings.
        waiting = sorted((reported, n, finding) for n, (finding, (reported, _)) in enumerate(stored.items()))
        for n, e in enumerate(sorted(rows, key=lambda e: e.loaded), len(stored)):
            while waiting and waiting[0][0] + self.allowed < e.loaded:
                reported, _, finding = heappop(waiting)
                _, seen = found.pop(finding)
                settled[finding] = reported + self.allowed
                if seen is None or latest is None or latest <= seen:
                    yield OVERDUE(key[0], *finding, reported, reported + self.allowed, seen)
            latest = _later(latest, e.scanned)
            finding = (e.port, e.protocol, e.vuln_name)
            if not e.critical or finding in settled:
                continue
            if finding not in found:
                if known and self.settled.containsKey(finding):
                    continue
                found[finding] = (e.loaded, None)
                heappush(waiting, (e.loaded, n, finding))
            reported, seen = found[finding]
            found[finding] = (reported, _later(seen, e.scanned))

        for finding, due in settled.items():
            self.settled.updateValue(finding, (due,))
            if finding in stored:
                self.open.removeKey(finding)
        for finding, times in found.items():
            if stored.get(finding) != times:
                self.open.updateValue(finding, times)
        if not known or latest != known[0]:
            self.scanned.update((latest,))
        self._wake(found.values())

    def _wake(self, times: Iterable[tuple]) -> None:
        """Set a timer for the first of the open findings to run out."""
        first = min((reported for reported, _ in times), default=None)
        if first is not None:
            self.handle.registerTimer((first + self.allowed - SLACK) // 1000 - 1)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        delivered = timerValues.getCurrentWatermarkInMs() * 1000 + SLACK
        latest = self.scanned.get()[0]
        left = []
        for finding, (reported, seen) in list(self.open.iterator()):
            due = reported + self.allowed
            if due > delivered:
                left.append((reported, seen))
                continue
            self.open.removeKey(tuple(finding))
            self.settled.updateValue(tuple(finding), (due,))
            if seen is None or latest is None or latest <= seen:
                yield OVERDUE(key[0], *finding, reported, due, seen)
        self._wake(left)


def overdue_findings(records: DataFrame, days: int = 14) -> DataFrame:
    """Streaming critical findings of ``records`` that were not fixed within ``days`` days."""
    events = delivery_events(records).withColumn("delivered", F.timestamp_micros("loaded"))
    found = (
        events.withWatermark("delivered", f"{SLACK // 1000} milliseconds")
        .groupBy("ip")
        .transformWithState(OverdueFindings(days), OVERDUE_DDL, "append", "eventTime")
    )
    identity = ("ip", "port", "protocol", "vuln_name")
    return found.select(*identity, _time("reported").alias("reported_at"), _time("due").alias("due_at"), _time("seen").alias("last_seen"))


def start_overdue_findings(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, schema: str, days: int = 14, files_per_batch: int = 1000, available_now: bool = True
) -> StreamingQuery:
    """Start reporting from the Parquet deliveries in ``source_dir``, taken in order of arrival.

    Deliveries must arrive in the order of ``loaded_at``. Restarting with the same
    folders resumes where the last run stopped.
    """
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = overdue_findings(records, days).writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    # Timers need this state store; the query keeps the setting it was started with.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.set(PROVIDER, before)


def reported_findings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All findings reported so far."""
    return read_store(spark, out_dir, REPORTS_DDL)
