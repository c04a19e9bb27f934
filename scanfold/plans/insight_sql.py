"""Reference SQL for the jobs of ``insight_jobs``, over the stored tables.

Each constant restates one job's result in plain SQL (DuckDB dialect) with
the tables registered as views under their own names; tests compare the
Spark job with it.
"""

from __future__ import annotations

from scanfold.plans.consolidation_sql import NESSUS_CONSOLIDATION, RSAS_CONSOLIDATION
from scanfold.plans.findings_sql import MEDIUM_HIGH, OPEN_PORT_ROWS, UNION_FINDINGS
from scanfold.plans.sql_fragments import trim

FINDING_PORT_STATE = f"""
    WITH scans AS (SELECT ip, source_file, min(starttime) AS seen_at
                   FROM (SELECT list_filter(address, lambda a: lower(a.addrtype) IN ('ipv4', 'ipv6'))[1].addr AS ip, *
                         FROM nmap_hosts WHERE lower({trim('status')}) = 'up')
                   WHERE ip IS NOT NULL GROUP BY ip, source_file HAVING min(starttime) IS NOT NULL),
         -- Of scans at the same time, the last one by file counts.
         times AS (SELECT ip, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(seen_at) AS nmap_time, max(source_file) AS nmap_file
                   FROM scans GROUP BY ip, seen_at),
         opened AS (SELECT DISTINCT ip, source_file, port, protocol FROM ({OPEN_PORT_ROWS}) o
                    WHERE EXISTS (SELECT 1 FROM nmap_hosts h WHERE h.source_file = o.source_file
                                  AND h.host_index = o.host_index AND lower({trim('h.status')}) = 'up'))
    SELECT f.source_file, f.source_row, f.ip, f.port, f.protocol, f.vuln_name, f.risk_rank, f.scan_time, t.nmap_file, t.nmap_time,
           CASE WHEN t.nmap_file IS NOT NULL THEN o.ip IS NOT NULL END AS port_open
    FROM (SELECT * FROM ({NESSUS_CONSOLIDATION}) WHERE ip IS NOT NULL AND port > 0 AND protocol IS NOT NULL) f
    ASOF LEFT JOIN times t ON t.ip = f.ip AND t.nmap_time <= f.scan_time
    LEFT JOIN opened o ON o.ip = f.ip AND o.source_file = t.nmap_file AND o.port = f.port AND o.protocol = f.protocol"""

_FIX_TIMES = f"""
    WITH rows AS (SELECT * FROM ({NESSUS_CONSOLIDATION}) WHERE ip IS NOT NULL AND scan_time IS NOT NULL),
         found AS (SELECT ip, port, protocol, plugin_id, min(scan_time) AS first_seen, max(scan_time) AS last_seen
                   FROM rows WHERE risk_rank >= 2 AND plugin_id IS NOT NULL GROUP BY ALL)
    SELECT f.plugin_id, epoch_us(min(r.scan_time)) - epoch_us(f.first_seen) AS took
    FROM found f LEFT JOIN (SELECT DISTINCT ip, scan_time FROM rows) r ON r.ip = f.ip AND r.scan_time > f.last_seen
    GROUP BY f.ip, f.port, f.protocol, f.plugin_id, f.first_seen, f.last_seen"""

# The p-th percentile is the smallest duration that at least p% do not exceed.
TIME_TO_FIX = f"""
    WITH times AS (SELECT plugin_id, list_sort(list(took) FILTER (WHERE took IS NOT NULL)) AS t, count(*) AS n FROM ({_FIX_TIMES}) GROUP BY plugin_id)
    SELECT plugin_id, coalesce(len(t), 0) AS n_fixed, n - coalesce(len(t), 0) AS n_open,
           t[CAST((len(t) * 50 + 99) // 100 AS INTEGER)] / 86400000000 AS median_days,
           t[CAST((len(t) * 90 + 99) // 100 AS INTEGER)] / 86400000000 AS p90_days
    FROM times"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _level(prefix: int, below: str) -> str:
    """Networks of one prefix length over the findings, each with the flag whether a smaller chosen network holds it."""
    octets = prefix // 8
    network = f"array_to_string(o[1:{octets}] || list_resize(['0'][1:0], {4 - octets}, '0'), '.') || '/{prefix}'"
    return f"""
         n{prefix} AS (SELECT {network} AS network, count(*) AS n_findings, count(*) FILTER (WHERE NOT held) AS n_own,
                              count(DISTINCT ip) AS n_hosts, max(risk_rank) AS max_rank
                       FROM {below} GROUP BY 1 HAVING 100 * count(*) FILTER (WHERE NOT held) >= (SELECT count(*) FROM f)),
         f{prefix} AS (SELECT * REPLACE (held OR {network} IN (SELECT network FROM n{prefix}) AS held) FROM {below})"""


SUBNET_EXPOSURE = f"""
    WITH f AS (SELECT ip, risk_rank, string_split(ip, '.') AS o, false AS held FROM ({MEDIUM_HIGH})
               WHERE regexp_full_match(ip, '{_OCTET}(\\.{_OCTET}){{3}}')),
         {_level(32, 'f')}, {_level(24, 'f32')}, {_level(16, 'f24')}, {_level(8, 'f16')}
    SELECT * FROM n32 UNION ALL SELECT * FROM n24 UNION ALL SELECT * FROM n16 UNION ALL SELECT * FROM n8"""

HOST_ISSUES = f"""
    WITH RECURSIVE
         f AS (SELECT row_number() OVER () AS id, *,
                      CASE WHEN vuln_name IS NOT NULL THEN ['name ' || vuln_name] ELSE [] END || list_transform(cves, lambda c: 'cve ' || c) AS marks
               FROM (SELECT 'nessus' AS scanner, ip, port, vuln_name, risk_rank, cves FROM ({NESSUS_CONSOLIDATION})
                     UNION ALL SELECT 'rsas', ip, port, vuln_name, risk_rank, cves FROM ({RSAS_CONSOLIDATION}))
               WHERE risk_rank >= 2 AND ip IS NOT NULL AND (vuln_name IS NOT NULL OR len(cves) > 0)),
         links AS (SELECT DISTINCT ip, marks[1] AS a, unnest(marks) AS b FROM f),
         both_ways AS (SELECT ip, a, b FROM links UNION SELECT ip, b, a FROM links),
         reached AS (SELECT ip, a AS mark, a AS other FROM both_ways
                     UNION SELECT r.ip, r.mark, l.b FROM reached r JOIN both_ways l ON l.ip = r.ip AND l.a = r.other),
         issues AS (SELECT ip, mark, min(other) AS issue FROM reached GROUP BY ip, mark)
    SELECT f.ip, list_sort(list_distinct(list(vuln_name))) AS vuln_names,
           list_sort(list_distinct(flatten(list(cves)))) AS cves, list_sort(list_distinct(list(port))) AS ports,
           list_sort(list_distinct(list(scanner))) AS scanners, max(risk_rank) AS max_rank, count(*) AS n_findings
    FROM f JOIN issues i ON i.ip = f.ip AND i.mark = f.marks[1] GROUP BY f.ip, i.issue"""

SIMILAR_VULNERABILITY_NAMES = f"""
    WITH names AS (SELECT vuln_name AS name, list_sort(list_distinct(list(scanner))) AS scanners,
                          regexp_replace(lower(vuln_name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS plain
                   FROM ({UNION_FINDINGS}) WHERE vuln_name IS NOT NULL GROUP BY vuln_name),
         pairs AS (SELECT DISTINCT name, substr(plain, i, 2) AS pair
                   FROM (SELECT name, plain, unnest(range(1, length(plain))) AS i FROM names)),
         sizes AS (SELECT name, count(*) AS n FROM pairs GROUP BY name),
         shared AS (SELECT a.name AS name_a, b.name AS name_b, count(*) AS k
                    FROM pairs a JOIN pairs b ON a.pair = b.pair AND a.name < b.name GROUP BY ALL)
    SELECT name_a, name_b, k / (x.n + y.n - k) AS similarity, a.scanners AS scanners_a, b.scanners AS scanners_b
    FROM shared JOIN sizes x ON x.name = name_a JOIN sizes y ON y.name = name_b
    JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
    WHERE 5 * k >= 4 * (x.n + y.n - k)"""
