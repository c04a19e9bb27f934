"""The upload file table: routing files to scanner modules and repairing names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.functions import file_name
from scanfold.sources import formats


def scanner_of(name: Column, path: Column) -> Column:
    """Scanner module of a file by its name and path; the first matching rule wins.

    The catalog workbook, then AWVS, RSAS and open-port workbooks by name
    prefix, Nmap XML, Nessus CSV or .nessus, and HTML reports by the scanner
    named in their folder. Everything else is 'unknown'.
    """
    n = F.lower(name)
    p = F.lower(path)
    xlsx = n.endswith(".xlsx")
    html = n.endswith(".html") | n.endswith(".htm")
    return (
        F.when(n == "nessus中文报告.xlsx", "catalog")
        .when(n.startswith("awvsreport") & xlsx, "awvs")
        .when(n.startswith("漏洞报告") & xlsx, "rsas")
        .when(n.startswith("开放端口") & xlsx, "nmap")
        .when(n.endswith(".xml"), "nmap")
        .when(n.endswith(".csv") | n.endswith(".nessus"), "nessus")
        .when(html & p.contains("awvs"), "awvs")
        .when(html & p.contains("rsas"), "rsas")
        .otherwise("unknown")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Each file's name and the scanner module that should read it."""
    name = file_name("path")
    return files.select("path", name.alias("name"), scanner_of(name, F.col("path")).alias("scanner"))


@F.pandas_udf(T.StringType())
def repaired_path(paths: pd.Series) -> pd.Series:
    """Path with each garbled segment (GBK or UTF-8 bytes read as CP437) restored."""
    return paths.map(lambda p: None if p is None else formats.repair_path(p))


def repair_names(files: DataFrame) -> DataFrame:
    """Original and repaired path of every file, and whether a repair happened."""
    fixed = files.select(F.col("path").alias("original_path"), repaired_path("path").alias("repaired_path"))
    return fixed.withColumn("changed", F.col("repaired_path") != F.col("original_path"))
