"""Reference SQL for the jobs of ``ports_jobs``, over the stored tables.

Each constant restates one job's result in plain SQL (DuckDB dialect) with
the tables registered as views under their own names; tests compare the
Spark job with it.
"""

from __future__ import annotations

from scanfold.plans.findings_sql import OPEN_PORT_ROWS
from scanfold.plans.sql_fragments import trim

_OBSERVATIONS = f"SELECT * FROM ({OPEN_PORT_ROWS}) WHERE ip IS NOT NULL"

OPEN_PORT_ROWS_SQL = OPEN_PORT_ROWS

MERGE_HOST_SCANS = f"""
    SELECT ip, port, protocol, list_sort(list_distinct(list(service))) AS services,
           list_sort(list_distinct(list(source_file))) AS sources,
           min(discovered_at) AS first_seen, max(discovered_at) AS last_seen, count(*) AS n_rows
    FROM ({_OBSERVATIONS}) GROUP BY ip, port, protocol"""

PORT_FREQUENCY = f"""
    SELECT port, protocol, count(DISTINCT (ip, source_file)) AS n_open, count(DISTINCT ip) AS n_hosts
    FROM ({_OBSERVATIONS}) GROUP BY port, protocol"""

PORT_PERSISTENCE = f"""
    WITH o AS (SELECT ip, port, protocol, count(DISTINCT source_file) AS n_open
               FROM ({_OBSERVATIONS}) GROUP BY ip, port, protocol),
         s AS (SELECT ip, count(DISTINCT source_file) AS n_scans
               FROM (SELECT list_filter(address, lambda a: lower(a.addrtype) IN ('ipv4', 'ipv6'))[1].addr AS ip,
                            source_file FROM nmap_hosts)
               WHERE ip IS NOT NULL GROUP BY ip)
    SELECT o.ip, o.port, o.protocol, o.n_open, coalesce(s.n_scans, 0) AS n_scans,
           CASE WHEN coalesce(s.n_scans, 0) < 2 THEN 'undetermined'
                WHEN 100 * o.n_open >= 80 * s.n_scans THEN 'persistent'
                ELSE 'transient' END AS status
    FROM o LEFT JOIN s ON o.ip = s.ip"""

PORT_STATS = f"""
    SELECT 'port' AS dimension, CAST(port AS VARCHAR) AS value, count(*) AS n_observations,
           count(DISTINCT ip) AS n_hosts
    FROM ({_OBSERVATIONS}) GROUP BY port
    UNION ALL
    SELECT 'service', service, count(*), count(DISTINCT ip) FROM ({_OBSERVATIONS}) GROUP BY service
    UNION ALL
    SELECT 'protocol', protocol, count(*), count(DISTINCT ip) FROM ({_OBSERVATIONS}) GROUP BY protocol"""

PORT_CHANGES = f"""
    WITH up AS (SELECT list_filter(address, lambda a: lower(a.addrtype) IN ('ipv4', 'ipv6'))[1].addr AS ip, *
                FROM nmap_hosts WHERE lower({trim('status')}) = 'up'),
         scans AS (SELECT ip, source_file, min(starttime) AS seen_at FROM up WHERE ip IS NOT NULL
                   GROUP BY ip, source_file HAVING min(starttime) IS NOT NULL),
         pairs AS (SELECT ip, source_file, seen_at, lag(source_file) OVER w AS old_file, lag(seen_at) OVER w AS old_at
                   FROM scans WINDOW w AS (PARTITION BY ip ORDER BY seen_at, source_file)),
         opened AS (SELECT DISTINCT ip, source_file, p.portid AS port, upper(p.protocol) AS protocol
                    FROM (SELECT ip, source_file, unnest(ports) AS p FROM up) WHERE lower({trim('p.state')}) = 'open'),
         sides AS (SELECT s.ip, o.port, o.protocol, s.source_file, s.old_at, s.seen_at, 'opened' AS change
                   FROM pairs s JOIN opened o ON o.ip = s.ip AND o.source_file = s.source_file
                   WHERE s.old_file IS NOT NULL
                   UNION ALL
                   SELECT s.ip, o.port, o.protocol, s.source_file, s.old_at, s.seen_at, 'closed'
                   FROM pairs s JOIN opened o ON o.ip = s.ip AND o.source_file = s.old_file)
    SELECT ip, port, protocol, source_file, any_value(change) AS change,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(old_at) AS previous_at,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(seen_at) AS changed_at
    FROM sides GROUP BY ip, port, protocol, source_file, old_at, seen_at HAVING count(*) = 1"""
