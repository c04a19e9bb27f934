"""One vulnerability under several names: issues of a host across scanners, and similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions.risk import MEDIUM
from scanfold.storage import new_work_dir


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for the nodes of ``links`` (a, b); the group is the least node that can be reached.

    Each round links every node and its neighbours to the least of them, first
    for greater neighbours and then for lesser ones, until all links of a group
    lead to its least node. Rounds grow with the logarithm of the longest
    chain. Minima are combined before the shuffle, so a node with very many
    neighbours costs no task more than its share.
    """
    links = _written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        upper = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("least"))
        lower = upper.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _written(lower.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("group"))


def _are_settled(links: DataFrame) -> bool:
    """Whether every greater end has one link and leads to a node that is no greater end itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up = 1 and down = 1").isEmpty()


def host_issues(nessus: DataFrame, rsas: DataFrame) -> DataFrame:
    """Findings of medium risk or above that name the same vulnerability on a host, merged into one row each.

    Two findings of a host belong together if they share their name or a CVE, or
    if a chain of such findings links them. Findings are first combined by host,
    name and CVEs, which leaves a host as many rows as it has vulnerabilities.
    """
    columns = ("ip", "port", "vuln_name", "risk_rank", "cves")
    rows = nessus.select(F.lit("nessus").alias("scanner"), *columns).unionByName(rsas.select(F.lit("rsas").alias("scanner"), *columns))
    named = F.col("vuln_name").isNotNull() | (F.size("cves") > 0)
    rows = rows.filter((F.col("risk_rank") >= MEDIUM) & F.col("ip").isNotNull() & named)
    kinds = rows.groupBy("ip", "vuln_name", "cves").agg(
        F.collect_set("port").alias("ports"), F.collect_set("scanner").alias("scanners"), F.max("risk_rank").alias("max_rank"), F.count("*").alias("n_findings")
    )
    marks = F.concat(
        F.when(F.col("vuln_name").isNotNull(), F.array(F.concat(F.lit("name "), "vuln_name"))).otherwise(F.array().cast("array<string>")),
        F.transform("cves", lambda c: F.concat(F.lit("cve "), c)),
    )
    kinds = _written(kinds.withColumn("marks", F.transform(marks, lambda m: F.struct(F.col("ip"), m.alias("mark")))), "vulnerabilities")
    first = F.get("marks", 0)
    groups = connected(kinds.select(first.alias("a"), F.explode("marks").alias("b")))
    merged = kinds.withColumn("node", first).join(groups, "node", "left").groupBy(F.coalesce("group", "node").alias("issue")).agg(
        F.collect_set("vuln_name").alias("vuln_names"), F.collect_set("cves").alias("cves"), F.collect_set("ports").alias("ports"),
        F.collect_set("scanners").alias("scanners"), F.max("max_rank").alias("max_rank"), F.sum("n_findings").alias("n_findings"),
    )
    flat = [F.array_sort(F.array_distinct(F.flatten(c))).alias(c) for c in ("cves", "ports", "scanners")]
    return merged.select("issue.ip", F.array_sort("vuln_names").alias("vuln_names"), *flat, "max_rank", "n_findings")


def _character_pairs(name: Column) -> Column:
    """Distinct neighbouring characters of a name as numbers, looking only at its letters and decimal digits, in lower case."""
    plain = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
    starts = F.when(F.length(plain) > 1, F.sequence(F.lit(1), F.length(plain) - 1)).otherwise(F.array().cast("array<int>"))
    code = lambda i: F.ascii(F.substring(plain, i, F.lit(1))).cast("long")
    return F.array_distinct(F.transform(starts, lambda i: code(i) * (1 << 21) + code(i + 1)))


def similar_names(findings: DataFrame) -> DataFrame:
    """Pairs of vulnerability names in ``findings`` (vuln_name, scanner) that share at least 80% of their character pairs.

    Names are compared only if they share one of their rarest pairs: of two
    names that are similar enough, each has a common pair among its first fifth,
    whatever the order, so none is missed.
    """
    names = findings.filter("vuln_name is not null").groupBy("vuln_name").agg(F.array_sort(F.collect_set("scanner")).alias("scanners"))
    # Written first, so that characters are looked at once per name, not once per finding.
    names = _written(names, "names")
    pairs = names.select("vuln_name", F.explode(_character_pairs(F.col("vuln_name"))).alias("pair"))
    ordered = pairs.join(pairs.groupBy("pair").agg(F.count("*").alias("n")), "pair").groupBy("vuln_name").agg(
        F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("ordered")
    )
    ordered = _written(ordered.select("vuln_name", F.col("ordered.pair").alias("pairs"), F.size("ordered").alias("size")), "ordered-names")

    def side(end: str) -> DataFrame:
        rare = F.posexplode(F.slice("pairs", 1, F.floor(F.col("size") / 5).cast("int") + 1)).alias(f"place_{end}", "pair")
        return ordered.select(*[F.col(c).alias(f"{c}_{end}") for c in ordered.columns], rare)

    # Few names make many candidates, so their number of tasks does not follow from their bytes.
    tasks = int(findings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = F.col("size_a") + F.col("size_b")
    # At the first pair that two names share, they can share no more than what is left of either.
    at_most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    candidates = side("a").repartition(tasks, "pair").join(side("b").repartition(tasks, "pair"), "pair")
    candidates = candidates.filter((F.col("vuln_name_a") < F.col("vuln_name_b")) & (9 * at_most >= 4 * both))
    shared = candidates.withColumn("shared", F.size(F.array_intersect("pairs_a", "pairs_b"))).filter(9 * F.col("shared") >= 4 * both)
    found = shared.select(F.col("vuln_name_a").alias("name_a"), F.col("vuln_name_b").alias("name_b"), (F.col("shared") / (both - F.col("shared"))).alias("similarity"))
    for end in ("a", "b"):
        found = found.join(names.select(F.col("vuln_name").alias(f"name_{end}"), F.col("scanners").alias(f"scanners_{end}")), f"name_{end}")
    return found.distinct().select("name_a", "name_b", "similarity", "scanners_a", "scanners_b")
