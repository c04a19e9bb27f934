"""Reference SQL for the jobs of ``assets_jobs``, over the stored tables (DuckDB dialect)."""

from __future__ import annotations

from scanfold.plans.consolidation_sql import NESSUS_CONSOLIDATION
from scanfold.plans.findings_sql import AWVS_ROWS, CATALOG_ENTRIES, NESSUS_ROWS, RSAS_ROWS
from scanfold.plans.sql_fragments import IPV4_RE, blank, non_blank, trim

_ADDRESS = "list_filter(address, lambda a: lower(a.addrtype) IN ('ipv4', 'ipv6'))[1].addr"
_IS_ADDRESS = f"(regexp_full_match(host, '{IPV4_RE}') OR contains(host, ':'))"

ASSET_INVENTORY = f"""
    WITH listed AS (SELECT lower({trim('h')}) AS host, lower({trim('a')}) AS address, starttime
                    FROM (SELECT unnest(hostnames) AS h, {_ADDRESS} AS a, starttime FROM nmap_hosts)),
         named AS (SELECT host, address FROM listed WHERE host <> '' AND address IS NOT NULL AND NOT {_IS_ADDRESS}
                   QUALIFY row_number() OVER (PARTITION BY host ORDER BY starttime DESC NULLS LAST, address) = 1),
         seen AS (SELECT 'nessus' AS scanner, lower({trim('ip')}) AS host, risk_rank, scan_time AS at FROM ({NESSUS_ROWS})
                  UNION ALL SELECT 'rsas', lower({trim('ip')}), risk_rank, NULL FROM ({RSAS_ROWS})
                  UNION ALL SELECT 'awvs', lower({trim('host')}), risk_rank, scan_time FROM ({AWVS_ROWS})
                  UNION ALL SELECT 'nmap', nullif(lower({trim('h')}), ''), NULL,
                                   TIMESTAMP '1970-01-01 00:00:00' + to_seconds(starttime)
                  FROM (SELECT {_ADDRESS} AS h, starttime FROM nmap_hosts
                        UNION ALL SELECT unnest(hostnames), starttime FROM nmap_hosts))
    SELECT coalesce(n.address, s.host) AS asset,
           coalesce(list_sort(list(DISTINCT s.host) FILTER (WHERE NOT {_IS_ADDRESS.replace('host', 's.host')})), [])
               AS names,
           list_sort(list(DISTINCT s.scanner)) AS scanners,
           count(*) FILTER (WHERE s.risk_rank >= 2) AS n_findings, max(s.risk_rank) AS max_rank, max(s.at) AS last_seen
    FROM seen s LEFT JOIN named n ON s.host = n.host WHERE s.host IS NOT NULL GROUP BY 1"""

SCANNER_AGREEMENT = f"""
    WITH n AS (SELECT ip, cves, risk_rank FROM ({NESSUS_CONSOLIDATION}) WHERE ip IS NOT NULL),
         r AS (SELECT ip, cves, risk_rank FROM ({RSAS_ROWS}) WHERE ip IS NOT NULL),
         nc AS (SELECT ip, cve, max(risk_rank) AS risk_rank FROM (SELECT ip, unnest(cves) AS cve, risk_rank FROM n)
                WHERE ip IN (SELECT ip FROM r) GROUP BY ip, cve),
         rc AS (SELECT ip, cve, max(risk_rank) AS risk_rank FROM (SELECT ip, unnest(cves) AS cve, risk_rank FROM r)
                WHERE ip IN (SELECT ip FROM n) GROUP BY ip, cve)
    SELECT coalesce(nc.ip, rc.ip) AS ip, coalesce(nc.cve, rc.cve) AS cve,
           CASE WHEN rc.ip IS NULL THEN 'nessus' WHEN nc.ip IS NULL THEN 'rsas' ELSE 'both' END AS seen_by,
           nc.risk_rank AS nessus_rank, rc.risk_rank AS rsas_rank
    FROM nc FULL JOIN rc ON nc.ip = rc.ip AND nc.cve = rc.cve"""

REMEDIATION_TICKETS = f"""
    WITH texts AS (SELECT source_file, source_row, min({blank('name')}) AS name, min({non_blank('description')}) AS text,
                          min({non_blank('solution')}) AS advice
                   FROM nessus_findings GROUP BY source_file, source_row),
         rows AS (SELECT f.*, t.name, t.text, t.advice
                  FROM ({NESSUS_CONSOLIDATION}) f JOIN texts t USING (source_file, source_row)
                  WHERE f.risk_rank >= 2 AND f.ip IS NOT NULL AND f.plugin_id IS NOT NULL)
    SELECT ip, plugin_id, coalesce(any_value(c.cat_vuln_name), min(r.name)) AS vuln_name,
           coalesce(any_value(c.cat_description), min(r.text)) AS description,
           coalesce(any_value(c.cat_remediation), min(r.advice)) AS remediation,
           list_sort(list_distinct(flatten(list(r.cves)))) AS cves,
           coalesce(list_sort(list(DISTINCT r.port) FILTER (WHERE r.port IS NOT NULL)), []) AS ports,
           max(r.risk_rank) AS max_rank, min(r.scan_time) AS first_seen, max(r.scan_time) AS last_seen
    FROM rows r LEFT JOIN ({CATALOG_ENTRIES}) c ON r.plugin_id = c.plugin_key GROUP BY ip, plugin_id"""
