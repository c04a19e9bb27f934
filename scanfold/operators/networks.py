"""Networks in which findings concentrate, from single hosts to whole address blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions import ipv4_value
from scanfold.storage import new_work_dir

# Four decimal numbers up to 255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PLAIN_IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}$"
PREFIXES = (32, 24, 16, 8)


def _network(value: Column, prefix: int) -> Column:
    """First address and prefix length of a network, from its leading bits."""
    octets = [F.shiftright(F.shiftleft(value, 32 - prefix), s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit(f"/{prefix}"))


def subnet_exposure(findings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Networks that hold at least ``min_percent`` of all ``findings`` (ip, risk_rank) by themselves.

    Networks are judged from hosts to /8 blocks. What lies in a smaller network
    that was chosen no longer counts for the larger ones around it, so a block
    is not named for one bad host. Only IPv4 addresses count, repeated findings
    each. Findings are counted per address first; every wider level adds up
    the one below it.
    """
    hosts = findings.filter(F.col("ip").rlike(PLAIN_IPV4)).groupBy(ipv4_value("ip").alias("net")).agg(
        F.count("*").alias("n_findings"), F.max("risk_rank").alias("max_rank")
    )
    path = new_work_dir(findings.sparkSession, "host-findings")
    hosts.write.parquet(path)
    level = findings.sparkSession.read.parquet(path)
    level = level.withColumns({"n_own": F.col("n_findings"), "n_hosts": F.lit(1).cast("bigint")})
    total = level.agg(F.sum("n_findings")).first()[0] or 0
    is_chosen, chosen = F.col("n_own") * 100 >= min_percent * total, None
    for prefix, wider in zip(PREFIXES, (*PREFIXES[1:], 0)):
        found = level.filter(is_chosen).select(_network(F.col("net"), prefix).alias("network"), "n_findings", "n_own", "n_hosts", "max_rank")
        chosen = found if chosen is None else chosen.unionByName(found)
        level = level.withColumn("n_own", F.when(is_chosen, 0).otherwise(F.col("n_own")))
        level = level.groupBy(F.shiftright("net", prefix - wider).alias("net")).agg(
            F.sum("n_findings").alias("n_findings"), F.max("max_rank").alias("max_rank"), F.sum("n_own").alias("n_own"), F.sum("n_hosts").alias("n_hosts")
        )
    return chosen
