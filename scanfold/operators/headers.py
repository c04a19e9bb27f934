"""What the columns of reports with unfamiliar headers probably hold, judged by their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions.network import ipv4_value, url_scheme
from scanfold.functions.risk import risk_rank
from scanfold.functions.text import blank_or_na_to_null, trim_header


def name_form(name: Column) -> Column:
    """A vulnerability name without its version numbers, so that other releases of a product match."""
    return F.regexp_replace(F.lower(name), r"[0-9]+(\.[0-9]+)*", "#")


def _value_tests(value: Column) -> dict[str, Column]:
    """Whether a value looks like one of each standard field; earlier fields win ties."""
    return {
        "cve": value.rlike(r"(?i)^CVE-[0-9]{4}-[0-9]{4,}"),
        "ip": ipv4_value(value).isNotNull() | value.rlike(r"(?i)^[0-9a-f]{0,4}(:[0-9a-f]{0,4}){2,7}$"),
        "url": url_scheme(value).isNotNull(),
        "protocol": F.lower(value).isin("tcp", "udp"),
        "port": value.try_cast("int").between(1, 65535) & value.rlike("^[0-9]+$"),
        "risk": risk_rank(value).isNotNull(),
        "found_at": value.rlike("^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"),
        "vuln_name": F.col("known_name"),
    }


def suggest_fields(cells: DataFrame, names: DataFrame, least_share: float = 0.5) -> DataFrame:
    """(scanner, header, n_files, n_cells, field, share) for each header among ``cells``.

    ``cells`` has (scanner, source_file, header, value), ``names`` known
    vulnerability names as ``name``. ``field`` is the standard field that the
    largest share of the column's cells look like, if that is at least
    ``least_share``; otherwise field and share are null. Headers are compared
    trimmed and lower-cased; blank and N/A cells do not count. Equal cells of a
    file are counted before names are looked up, so a common value stays cheap.
    """
    value = blank_or_na_to_null(F.col("value"))
    counted = (
        cells.select("scanner", trim_header("header").alias("header"), "source_file", value.alias("value"))
        .filter("value is not null").groupBy("scanner", "header", "source_file", "value").agg(F.count("*").alias("n"))
    )
    known = names.select(name_form(F.col("name")).alias("form")).filter("form is not null").distinct().withColumn("is_known", F.lit(True))
    looked_up = counted.withColumn("form", name_form(F.col("value"))).join(known, "form", "left").withColumn("known_name", F.col("is_known").isNotNull())
    tests = _value_tests(F.col("value"))
    fits = [F.sum(F.when(test, F.col("n")).otherwise(0)).alias(f"fits_{field}") for field, test in tests.items()]
    columns = looked_up.groupBy("scanner", "header").agg(F.count_distinct("source_file").alias("n_files"), F.sum("n").alias("n_cells"), *fits)
    options = [
        F.struct((F.col(f"fits_{field}") / F.col("n_cells")).alias("share"), F.lit(-i).alias("order"), F.lit(field).alias("field"))
        for i, field in enumerate(tests)
    ]
    best = F.array_max(F.array(*options))
    sure = best["share"] >= least_share
    return columns.select(
        "scanner", "header", "n_files", "n_cells", F.when(sure, best["field"]).alias("field"), F.when(sure, best["share"]).alias("share")
    )
