"""How the words of each source differ from those of its language.

A source that repeats a phrase, quotes another one or holds a jargon uses some
words far more often than its language does. The audit lists these words, and
measures for each pair of sources how far their word frequencies lie apart.

The words of a source that stand out most are found by dominance. A word that
is more frequent in the source and rarer in the language than another one
stands out more, whatever the totals are. So every partition keeps only words
that fewer than ``top`` others dominate, and only these are ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanfold.llm.stored import stored

#: ASCII characters other than letters separate words; capitals count as small letters.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()
#: Frequencies are counted in parts of a billion.
SCALE = 1_000_000_000
#: So many different words of a partition are held before they are passed on.
MOST_HELD = 500_000


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, uses, documents) of every word of the whole texts, added up within each task.

    Every group of language and source also has one row without a term, so that
    groups without any word are known.
    """

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, held) in groups.items():
            n = len(uses)
            terms = pa.array([*uses, None], pa.binary()).cast(pa.string())
            numbers = [np.fromiter(values, np.int64, n) for values in (uses.values(), map(held.__getitem__, uses))]
            columns = [pa.repeat(lang, n + 1), pa.repeat(source, n + 1), terms, *(pa.array(np.append(x, 0)) for x in numbers)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "uses", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                uses, held = groups.setdefault((lang, source), (Counter(), Counter()))
                terms = Counter(text.translate(LETTERS).split())
                uses.update(terms)
                held.update(terms.keys())
            if sum(len(uses) for uses, _ in groups.values()) > MOST_HELD:
                yield from rows(groups)
                groups = {}
        yield from rows(groups)

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    parts = documents.select(*texts[:2], texts[2].cast("binary")).mapInArrow(
        run, "lang string, source string, term string, uses long, documents long"
    )
    return parts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def undominated(uses: np.ndarray, others: np.ndarray, place: np.ndarray, top: int) -> np.ndarray:
    """Positions of the rows that fewer than ``top`` rows dominate.

    A row dominates another one with at most as many uses, at least as many
    others and a later place; no two rows have one place. Rows are taken with
    dominating ones first. It is enough to look at rows that were kept: of all
    that dominate a row, the first ``top`` are always kept themselves.
    """
    order = np.lexsort((place, others, -uses))
    kept = np.empty(0, dtype=np.int64)
    for start in range(0, len(order), 512):
        some = order[start : start + 512]
        above = ((others[kept][:, None] <= others[some]) & (place[kept][:, None] < place[some])).sum(0)
        some, above = some[above < top], above[above < top]
        within = (others[some][:, None] <= others[some]) & (place[some][:, None] < place[some])
        kept = np.concatenate([kept, some[above + np.triu(within, 1).sum(0) < top]])
    return kept


def skyband(terms: DataFrame, top: int) -> DataFrame:
    """The rows of (lang, source, term, uses, lang_uses) that fewer than ``top`` rows of their group dominate, per task."""

    def reduce(held: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(held).sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")]).combine_chunks()
        groups = table.group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")]).column("count_all").to_numpy()
        uses, others = (table.column(c).to_numpy() for c in ("uses", "lang_uses"))
        kept, start = [], 0
        for n in groups:
            part = slice(start, start + n)
            kept.append(start + undominated(uses[part], others[part], np.arange(n), top))
            start += n
        return table.take(pa.array(np.concatenate(kept)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, limit = [], 0, MOST_HELD
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            rows += batch.num_rows
            if rows > limit:
                held = [reduce(held)]
                rows = held[0].num_rows
                limit = max(MOST_HELD, 2 * rows)
        if rows:
            yield from reduce(held).to_batches()

    return terms.select("lang", "source", "term", "uses", "lang_uses").mapInArrow(
        run, "lang string, source string, term string, uses long, lang_uses long"
    )


def _part(uses: Column, total: Column, kept: Column) -> Column:
    """A word's frequency in parts of a billion, smoothed by one use of every word; never 0."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.when(kept > 0, F.lit(1) + F.call_function("div", wide(uses + 1) * F.lit(SCALE).cast("decimal(10,0)"), wide(total + kept)))


def _parts(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same as :func:`_part` for ``total`` with the smoothing; in two steps, so that 64 bits are enough."""
    whole, rest = np.divmod((uses + 1) * 31_250, total)
    return 1 + whole * 32_000 + rest * 32_000 // total


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of every source from every other one of its language.

    ``terms`` has one row per language and kept term, with the sources that use
    it and how often. Each task adds up one square of sources per language.
    """
    sources: dict[str, dict[str, int]] = {}
    for g in groups.orderBy("lang", "source").collect():
        sources.setdefault(g["lang"], {})[g["source"]] = g["total"] + g["kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(some), len(some)), dtype=np.int64) for lang, some in sources.items()}
        for batch in batches:
            langs, used = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1)
            row = np.repeat(np.arange(len(langs)), used.value_lengths().to_numpy())
            names, uses = used.flatten().field("source"), used.flatten().field("uses").to_numpy()
            for lang in set(langs):
                total = np.array(list(sources[lang].values()))
                mine = np.flatnonzero(langs == lang)
                line = np.full(len(langs), -1)
                line[mine] = np.arange(len(mine))
                entries = line[row] >= 0
                table = np.zeros((len(mine), len(total)), dtype=np.int64)
                column = [sources_of[lang][x] for x in names.filter(pa.array(entries)).to_pylist()]
                table[line[row[entries]], column] = uses[entries]
                p = _parts(table, total)
                step = max(1, 2_000_000 // len(total) ** 2)
                for start in range(0, len(p), step):
                    some = p[start : start + step]
                    apart = some[:, :, None] - some[:, None, :]
                    sums[lang] += (apart * apart // some[:, None, :]).sum(0)
        for lang, square in sums.items():
            names = list(sources[lang])
            for i, source in enumerate(names):
                columns = [[lang] * len(names), [source] * len(names), names, square[i]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "source", "item", "value"])

    sources_of = {lang: {source: i for i, source in enumerate(some)} for lang, some in sources.items()}
    found = terms.select("lang", "used").mapInArrow(run, "lang string, source string, item string, value long")
    # Languages without any kept term have pairs too.
    listed = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    found = found.unionByName(listed.withColumn("value", F.lit(0).cast("long"))).filter("source <> item")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of ``documents`` (lang, source, text) diverges.

    Part ``pair`` compares a source with every other one of its language, part
    ``term`` lists the ``top`` words that a source uses more often than its
    language does. Words count if at least ``least_documents`` documents of the
    language hold them. With p and q as the two frequencies in parts of a
    billion, a word's value is (p - q)² / q, rounded down, and a pair's value
    is the sum over all counted words. Rank 1 has the highest value; equal ones
    are ordered by item.

    Null languages, sources and texts count as empty text. Repeated rows count
    each. Other columns are ignored. An empty table gives an empty result.
    Sources of a language are few enough to list all pairs of them, since the
    result does so.
    """
    counted = stored(count_terms(documents), "terms")
    words = counted.filter("term is not null")
    kept = words.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("used")
    )
    kept = stored(kept.filter(F.col("documents") >= least_documents).drop("documents"), "kept-terms")
    by_source = kept.select("lang", "term", "lang_uses", F.explode("used").alias("x")).select("lang", "x.source", "term", "x.uses", "lang_uses")
    langs = kept.groupBy("lang").agg(F.sum("lang_uses").alias("lang_total"), F.count("*").alias("kept"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = counted.filter("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "lang_total", "kept"]), "groups")

    pairs = _pairs(kept, groups)
    p = _part(F.col("uses"), F.col("total"), F.col("kept"))
    q = _part(F.col("lang_uses"), F.col("lang_total"), F.col("kept"))
    terms = skyband(by_source, top).join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).filter("p > q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms = terms.withColumns({"part": F.lit("term"), "rank": rank}).filter(F.col("rank") <= top)
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns).unionByName(terms.select(columns))
