"""Size-bounded Excel workbooks written in parallel.

Rows are spread over shards per split key (for example per scanner): a small
count per key decides how many shards each key needs, and a hash of the row
picks its shard, so a key holding a third of all rows simply gets more
shards. Identical rows are first collapsed into one row with a count
(combined map-side) and large counts are cut into chunks of fixed size; the
hash covers the chunk number too, so even a group of copies holding a third
of the report spreads over many shards. Spark sorts the rows by key, shard and
columns, and the tasks pass them on to the files as they come, so that no task
holds a workbook in memory. Rows are expanded back to their copies and cut into
files of at most ``max_rows`` data rows. File
names depend only on (key, shard, part), and each file is written to a
temporary name and renamed, so a retried task replaces its own files and
never leaves a partial one.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count, groupby, repeat
from operator import itemgetter
from typing import BinaryIO
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SHEET_MAX_DATA_ROWS = 1_048_575  # a sheet holds 1,048,576 rows, one is the header
SHEET_MAX_BYTES = 1 << 30  # of its XML; larger sheets would need an archive format that spreadsheets warn about
CELL_MAX_CHARS = 32_767
TRUNCATION_MARK = "…[truncated]"

# Characters XML 1.0 does not allow in documents.
_XML_FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿\ud800-\udfff]")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def clean_cell(value: str) -> tuple[str, bool]:
    """Cell text with forbidden characters removed, cut to the cell limit and marked."""
    text = _XML_FORBIDDEN.sub("", value)
    if len(text) > CELL_MAX_CHARS:
        return text[: CELL_MAX_CHARS - len(TRUNCATION_MARK)] + TRUNCATION_MARK, True
    return text, False


def _col_ref(i: int) -> str:
    letters = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        letters = chr(65 + r) + letters
    return letters


# XML readers turn a plain carriage return into a line feed.
CARRIAGE_RETURN = {"\r": "&#13;"}


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text, _ = clean_cell(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text, CARRIAGE_RETURN)}</t></is></c>'


_PARTS = {
    "[Content_Types].xml": (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
        'Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        'Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}


class Workbook:
    """A one-sheet .xlsx with a header row, written row by row; strings are inline, so no shared table is needed."""

    def __init__(self, file: BinaryIO, columns: list[str]) -> None:
        self.zip = zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED)
        for name, text in _PARTS.items():
            self.zip.writestr(name, text)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w")
        self.refs = [_col_ref(i) for i in range(len(columns))]
        self.n_rows = self.size = 0
        self._write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n')
        self._write('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        self._write(self._row(1, columns))

    def _row(self, n: int, values: Iterable) -> str:
        return f'<row r="{n}">' + "".join(_cell(f"{r}{n}", v) for r, v in zip(self.refs, values)) + "</row>"

    def _write(self, text: str) -> None:
        self.size += self.sheet.write(text.encode("utf-8"))

    def add(self, row: Iterable) -> None:
        self.n_rows += 1
        self._write(self._row(self.n_rows + 1, row))

    def close(self) -> None:
        self._write("</sheetData></worksheet>")
        self.sheet.close()
        self.zip.close()


def workbook_bytes(columns: list[str], rows: list[tuple]) -> bytes:
    """The content of a workbook of these rows."""
    buf = io.BytesIO()
    book = Workbook(buf, columns)
    for row in rows:
        book.add(row)
    book.close()
    return buf.getvalue()


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    elif "://" not in uri:
        uri = "file://" + uri
    return pafs.FileSystem.from_uri(uri)


@contextmanager
def atomic_file(uri_dir: str, name: str) -> Iterator[BinaryIO]:
    """A stream to ``uri_dir/name``, written under a temporary name and renamed at the end.

    The temporary name carries the number of the task's attempt, so a retried
    task also removes what its lost attempts left.
    """
    fs, base = _filesystem(uri_dir)
    fs.create_dir(base, recursive=True)
    task = TaskContext.get()
    attempt = task.attemptNumber() if task else 0
    tmp = f"{base}/.{name}.{attempt}.tmp"
    with fs.open_output_stream(tmp) as fh:
        yield fh
    fs.move(tmp, f"{base}/{name}")
    for left in fs.get_file_info([f"{base}/.{name}.{i}.tmp" for i in range(attempt)]):
        if left.type == pafs.FileType.File:
            fs.delete_file(left.path)


def write_file_atomically(uri_dir: str, name: str, data: bytes) -> None:
    """Write ``data`` to ``uri_dir/name``, which never holds a part of it only."""
    with atomic_file(uri_dir, name) as fh:
        fh.write(data)


def write_workbooks(
    report: DataFrame,
    out_dir: str,
    split: str | None,
    max_rows: int = SHEET_MAX_DATA_ROWS,
    rows_per_shard: int = 100_000,
    copies_per_chunk: int = 10_000,
) -> DataFrame:
    """Write ``report`` as workbooks under ``out_dir/<split value>/`` and return the manifest.

    With ``split`` None the whole report is one set, written under
    ``out_dir/all/``. The manifest has one row per written file: (split,
    file_name, n_rows). It is computed lazily; write it out (or collect it)
    once to run the export.
    """
    columns = report.columns
    if split is None:
        split = "_all"
        report = report.withColumn(split, F.lit("all"))
    keys = columns if split in columns else [*columns, split]
    distinct = report.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    n_chunks = F.ceil(F.col("_copies") / copies_per_chunk).cast("int")
    chunked = distinct.select(
        *keys, "_copies", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk")
    ).select(
        *keys,
        "_chunk",
        F.least(F.lit(copies_per_chunk).cast("bigint"), F.col("_copies") - F.col("_chunk") * copies_per_chunk).alias(
            "_n"
        ),
    )
    counts = chunked.groupBy(split).agg(F.sum("_n").alias("_total"))
    # One row per split value; adaptive execution broadcasts it at run time
    # when its measured size allows.
    counts = counts.withColumn("_shards", F.greatest(F.lit(1), F.ceil(F.col("_total") / rows_per_shard)))
    fingerprint = F.xxhash64(*[F.col(c) for c in columns], F.col("_chunk"))
    keyed = chunked.join(counts.select(split, "_shards"), split).withColumn(
        "_shard", F.pmod(fingerprint, F.col("_shards"))
    ).drop("_shards", "_chunk")

    integral = {
        f.name
        for f in report.schema.fields
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    }

    def value(v, integer: bool):
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
            return None
        if integer:
            return int(v)
        if isinstance(v, bool):
            return v
        return str(v)

    kinds = [c in integral for c in columns]

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            places = zip(pdf[split], pdf["_shard"], pdf["_n"])
            for (key, shard, n), row in zip(places, pdf[columns].itertuples(index=False, name=None)):
                yield from repeat(((key, int(shard)), tuple(value(v, k) for v, k in zip(row, kinds))), int(n))

    def write_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (key, shard), rows in groupby(rows_of(batches), key=itemgetter(0)):
            following = next(rows, None)
            for part in count():
                if following is None:
                    break
                name = f"{key}-{shard:05d}-{part:03d}.xlsx"
                with atomic_file(f"{out_dir.rstrip('/')}/{key}", name) as fh:
                    book = Workbook(fh, columns)
                    while following is not None and book.n_rows < max_rows and book.size < SHEET_MAX_BYTES:
                        book.add(following[1])
                        following = next(rows, None)
                    book.close()
                yield pd.DataFrame([(str(key), f"{key}/{name}", book.n_rows)], columns=["split", "file_name", "n_rows"])

    order = [F.col(c).asc_nulls_last() for c in columns]
    placed = keyed.repartition(split, "_shard").sortWithinPartitions(split, "_shard", *order)
    return placed.mapInPandas(write_sorted, MANIFEST_SCHEMA)
