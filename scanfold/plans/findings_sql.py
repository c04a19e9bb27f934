"""Reference SQL for the jobs of ``findings_jobs``, over the stored tables.

Each constant restates one job's result in plain SQL (DuckDB dialect) with
the tables registered as views under their own names; tests compare the
Spark job with it. Shared row sets (the standardized scanner tables and
their union) are written once below and embedded as common table
expressions.
"""

from __future__ import annotations

from scanfold.plans.sql_fragments import (
    blank,
    cves,
    file_name,
    ipv4_value,
    label_en,
    label_zh,
    non_blank,
    plugin_key,
    port,
    protocol,
    rank,
    resolve_sheet,
    trim,
    url_host,
    url_port,
    url_scheme,
)

FINDING_FIELDS = ("ip", "port", "protocol", "vuln_name", "risk", "description", "remediation", "cve")
ALL_SHEET_FIELDS = FINDING_FIELDS + ("service", "found_at")

# Standardized Nessus rows (without catalog completion).
NESSUS_ROWS = f"""
    SELECT source_file, source_row, {blank('host')} AS ip, {port('port')} AS port,
           {protocol('protocol')} AS protocol, {plugin_key('plugin_id')} AS plugin_id,
           {blank('name')} AS vuln_name, {rank('risk')} AS risk_rank, risk AS risk_raw, scan_time
    FROM nessus_findings"""

# The plugin catalog, one entry per normalized plugin id (lowest source_row wins).
CATALOG_ENTRIES = f"""
    SELECT plugin_key,
           arg_min_null({blank('vuln_name')}, source_row) AS cat_vuln_name,
           arg_min_null({non_blank('description')}, source_row) AS cat_description,
           arg_min_null({non_blank('remediation')}, source_row) AS cat_remediation,
           arg_min_null(cve, source_row) AS cat_cve
    FROM (SELECT *, {plugin_key('plugin_id')} AS plugin_key FROM plugin_catalog)
    WHERE plugin_key IS NOT NULL
    GROUP BY plugin_key"""

# Standardized RSAS rows from workbook cells under an 'rsas' folder.
RSAS_ROWS = f"""
    SELECT source_file, sheet, source_row, ip, {port('port')} AS port, upper(protocol) AS protocol, vuln_name,
           {rank('risk')} AS risk_rank, risk AS risk_raw, description, remediation, {cves('cve')} AS cves
    FROM ({resolve_sheet("source_file LIKE '%/rsas/%'", FINDING_FIELDS, False)})"""

# Standardized AWVS web findings.
AWVS_ROWS = f"""
    SELECT source_file, source_row, {blank('url')} AS url, {url_host('url')} AS host, {url_port('url')} AS port,
           {blank('vuln_name')} AS vuln_name, {rank('severity')} AS risk_rank,
           {label_zh(rank('severity'))} AS risk_label, {blank('evidence')} AS evidence,
           {blank('recommendation')} AS remediation, {blank('scope')} AS scope,
           {blank('plugin_id')} AS plugin_id, scan_time
    FROM awvs_alerts"""

# All three scanners in one format.
UNION_ROWS = f"""
    SELECT 'nessus' AS scanner, 'nessus:' || {file_name('source_file')} AS source, source_file,
           CAST(NULL AS VARCHAR) AS sheet, source_row, ip, port, CAST(NULL AS VARCHAR) AS url, vuln_name, risk_rank
    FROM ({NESSUS_ROWS})
    UNION ALL
    SELECT 'rsas', 'rsas:' || {file_name('source_file')}, source_file, sheet, source_row, ip, port,
           CAST(NULL AS VARCHAR), vuln_name, risk_rank
    FROM ({RSAS_ROWS})
    UNION ALL
    SELECT 'awvs', 'awvs:' || {file_name('source_file')}, source_file, CAST(NULL AS VARCHAR), source_row, host,
           port, url, vuln_name, risk_rank
    FROM ({AWVS_ROWS})"""

MEDIUM_HIGH_ROWS = f"""
    SELECT scanner, source_file, sheet, source_row, ip, port, url, vuln_name, risk_rank,
           {label_zh('risk_rank')} AS risk_label
    FROM ({UNION_ROWS}) WHERE risk_rank >= 2"""

# Open ports of the Nmap host records.
OPEN_PORT_ROWS = f"""
    SELECT list_filter(address, lambda a: lower(a.addrtype) IN ('ipv4', 'ipv6'))[1].addr AS ip,
           p.portid AS port, upper(p.protocol) AS protocol, {blank('p.service')} AS service,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(starttime) AS discovered_at,
           source_file, host_index
    FROM (SELECT *, unnest(ports) AS p FROM nmap_hosts)
    WHERE lower({trim('p.state')}) = 'open'"""

UNION_FINDINGS = UNION_ROWS

MEDIUM_HIGH = MEDIUM_HIGH_ROWS

NORMALIZE_AWVS = AWVS_ROWS

MEDIUM_HIGH_HOSTS = f"""
    SELECT ip, count(*) AS n_findings, count(*) FILTER (WHERE risk_rank = 4) AS n_critical,
           count(*) FILTER (WHERE risk_rank = 3) AS n_high, count(*) FILTER (WHERE risk_rank = 2) AS n_medium
    FROM ({UNION_ROWS}) WHERE ip IS NOT NULL AND risk_rank >= 2 GROUP BY ip"""

HOST_SUMMARY = f"""
    SELECT ip, count(*) AS n_findings, count(*) FILTER (WHERE risk_rank = 4) AS n_critical,
           count(*) FILTER (WHERE risk_rank = 3) AS n_high, count(*) FILTER (WHERE risk_rank = 2) AS n_medium,
           count(*) FILTER (WHERE risk_rank = 1) AS n_low, CAST(max(risk_rank) AS INTEGER) AS max_rank
    FROM ({UNION_ROWS}) WHERE ip IS NOT NULL GROUP BY ip"""

DISTINCT_IPS = f"""
    SELECT DISTINCT {blank('host')} AS ip FROM nessus_findings WHERE {blank('host')} IS NOT NULL"""

MERGE_BY_URL = f"""
    SELECT url,
           arg_min_null(vuln_name, (-coalesce(risk_rank, -1), source_file, source_row)) AS vuln_name,
           arg_min_null(risk_rank, (-coalesce(risk_rank, -1), source_file, source_row)) AS risk_rank,
           arg_min_null(scope, (-coalesce(risk_rank, -1), source_file, source_row)) AS scope,
           arg_min_null(plugin_id, (-coalesce(risk_rank, -1), source_file, source_row)) AS plugin_id,
           list_sort(list_distinct(list(vuln_name))) AS vuln_names, count(*) AS n_records
    FROM ({AWVS_ROWS}) WHERE url IS NOT NULL GROUP BY url"""

MERGE_EVIDENCE = f"""
    SELECT url, CASE WHEN len(texts) > 0 THEN array_to_string(texts, chr(10)) END AS evidence,
           CAST(len(texts) AS INTEGER) AS n_evidence
    FROM (SELECT {blank('url')} AS url, list_sort(list_distinct(list({blank('evidence')}))) AS texts
          FROM awvs_alerts WHERE {blank('url')} IS NOT NULL GROUP BY 1)"""

FINDING_HISTORY = f"""
    SELECT url, vuln_name, min(scan_time) AS first_seen, max(scan_time) AS last_seen, count(*) AS n_records,
           count(DISTINCT source_file) AS n_scans
    FROM ({AWVS_ROWS}) WHERE url IS NOT NULL GROUP BY url, vuln_name"""

WEB_HOST_TOTALS = f"""
    SELECT host, count(*) AS n_findings, count(DISTINCT url) AS n_urls,
           count(*) FILTER (WHERE risk_rank = 3) AS n_high, count(*) FILTER (WHERE risk_rank = 2) AS n_medium,
           count(*) FILTER (WHERE risk_rank = 1) AS n_low, CAST(max(risk_rank) AS INTEGER) AS max_rank
    FROM ({AWVS_ROWS}) WHERE host IS NOT NULL GROUP BY host"""

_RISK_RAW_VALUES = f"""
    SELECT risk AS risk_raw FROM nessus_findings
    UNION ALL SELECT severity FROM awvs_alerts
    UNION ALL SELECT risk FROM ({resolve_sheet('TRUE', ('risk',), True)})"""

RISK_LEVELS = f"""
    SELECT risk_raw, {rank('risk_raw')} AS risk_rank, {label_en(rank('risk_raw'))} AS label_en,
           {label_zh(rank('risk_raw'))} AS label_zh, count(*) AS n_rows
    FROM ({_RISK_RAW_VALUES}) GROUP BY risk_raw"""

URL_ENDPOINT = f"""
    SELECT url, {url_scheme('url')} AS scheme, {url_host('url')} AS host, {url_port('url')} AS port
    FROM (SELECT DISTINCT url FROM awvs_alerts WHERE url IS NOT NULL)"""

EXTRACT_CVES = f"""
    SELECT source_file, source_row, cve, {cves('cve')} AS cves, CAST(len({cves('cve')}) AS INTEGER) AS n_cves
    FROM nessus_findings WHERE cve IS NOT NULL"""

SOURCE_LABEL = f"""
    SELECT scanner, source_file, {file_name('source_file')} AS file_name,
           scanner || ':' || {file_name('source_file')} AS source
    FROM (SELECT DISTINCT 'nessus' AS scanner, source_file FROM nessus_findings
          UNION SELECT DISTINCT 'awvs', source_file FROM awvs_alerts
          UNION SELECT DISTINCT 'nmap', source_file FROM nmap_hosts)"""

COERCE_FIELDS = f"""
    SELECT source_file, source_row, port AS port_raw, protocol AS protocol_raw, {port('port')} AS port,
           coalesce({protocol('protocol')},
                    nullif(upper(regexp_extract({trim('port')}, '(?i)/(tcp|udp)$', 1)), '')) AS protocol,
           scan_time
    FROM nessus_findings"""

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# An IPv4 address with its neighbours: group 2 keeps the first two octets.
_IPV4_IN_TEXT = rf"(^|[^0-9.])({_OCTET}\.{_OCTET})\.{_OCTET}\.{_OCTET}([^0-9.]|$)"


def _redact(x: str) -> str:
    # RE2 has no look-around: the neighbours are captured and put back. Two
    # passes handle addresses separated by a single character.
    once = f"regexp_replace({x}, '{_IPV4_IN_TEXT}', '\\1\\2.*.*\\3', 'g')"
    return f"regexp_replace({once}, '{_IPV4_IN_TEXT}', '\\1\\2.*.*\\3', 'g')"


REDACT_REPORT = f"""
    SELECT source_file, source_row, {_redact('url')} AS url, {_redact('host')} AS host,
           {_redact('evidence')} AS evidence, vuln_name, risk_rank
    FROM ({AWVS_ROWS}) WHERE risk_rank >= 2"""

ENRICH_PLUGINS = f"""
    SELECT f.source_file, f.source_row, f.plugin_key AS plugin_id,
           coalesce({blank('f.name')}, c.cat_vuln_name) AS vuln_name,
           coalesce({non_blank('f.description')}, c.cat_description) AS description,
           coalesce({non_blank('f.solution')}, c.cat_remediation) AS remediation,
           {cves('f.cve', 'c.cat_cve')} AS cves,
           c.plugin_key IS NOT NULL AS matched
    FROM (SELECT *, {plugin_key('plugin_id')} AS plugin_key FROM nessus_findings) f
    LEFT JOIN ({CATALOG_ENTRIES}) c ON f.plugin_key = c.plugin_key"""

FILTER_MIN_RISK = f"""
    SELECT source_file, source_row, host, port, name, risk FROM nessus_findings WHERE {rank('risk')} >= 3"""

RESOLVE_COLUMNS = f"""
    SELECT *, CAST({' + '.join(f'({f} IS NOT NULL)::INTEGER' for f in ALL_SHEET_FIELDS)} AS INTEGER) AS mapped
    FROM ({resolve_sheet('TRUE', ALL_SHEET_FIELDS, True)})"""

CATALOG_COVERAGE = f"""
    SELECT plugin_id, min({blank('name')}) AS vuln_name, count(*) AS n_rows,
           count(DISTINCT {blank('host')}) AS n_hosts
    FROM (SELECT {plugin_key('plugin_id')} AS plugin_id, host, name FROM nessus_findings) AS f
    WHERE plugin_id IS NOT NULL
      AND plugin_id NOT IN (SELECT {plugin_key('plugin_id')} FROM plugin_catalog
                            WHERE {plugin_key('plugin_id')} IS NOT NULL)
    GROUP BY plugin_id"""

CVE_INVENTORY = f"""
    SELECT cve, count(DISTINCT ip) AS n_hosts, count(*) AS n_findings, CAST(max(risk_rank) AS INTEGER) AS max_rank
    FROM (SELECT {blank('f.host')} AS ip, {rank('f.risk')} AS risk_rank,
                 unnest({cves('f.cve', 'c.cat_cve')}) AS cve
          FROM (SELECT *, {plugin_key('plugin_id')} AS plugin_key FROM nessus_findings) f
          LEFT JOIN ({CATALOG_ENTRIES}) c ON f.plugin_key = c.plugin_key)
    WHERE ip IS NOT NULL
    GROUP BY cve"""

TOP_VULNERABILITIES = f"""
    SELECT CAST(row_number() OVER (ORDER BY n_hosts DESC, max_rank DESC, vuln_name) AS INTEGER) AS rank,
           vuln_name, n_hosts, max_rank
    FROM (SELECT vuln_name, count(DISTINCT host) AS n_hosts, CAST(max(risk_rank) AS INTEGER) AS max_rank
          FROM (SELECT vuln_name, coalesce(ip, {url_host('url')}) AS host, risk_rank FROM ({MEDIUM_HIGH_ROWS}))
          WHERE vuln_name IS NOT NULL AND host IS NOT NULL
          GROUP BY vuln_name)
    ORDER BY n_hosts DESC, max_rank DESC, vuln_name
    LIMIT 20"""

LATE_DELIVERIES = """
    SELECT source_file, scan_time, loaded_at,
           CAST(date_diff('microsecond', scan_time, loaded_at) AS DOUBLE) / 3600000000.0 AS delay_hours, n_rows
    FROM (SELECT source_file, min(scan_time) AS scan_time, min(loaded_at) AS loaded_at, count(*) AS n_rows
          FROM nessus_findings GROUP BY source_file)
    WHERE scan_time IS NOT NULL AND loaded_at > scan_time + INTERVAL 7 DAY"""

DUPLICATE_RECORDS = """
    SELECT 'nessus' AS "table", source_file, source_row, count(*) AS copies
    FROM nessus_findings
    GROUP BY source_file, source_row, plugin_id, cve, cvss, risk, host, protocol, port, name, synopsis,
             description, solution, plugin_output, scan_time, loaded_at
    HAVING count(*) > 1
    UNION ALL
    SELECT 'awvs', source_file, source_row, count(*)
    FROM awvs_alerts
    GROUP BY source_file, source_row, url, vuln_name, severity, evidence, recommendation, scope, plugin_id,
             scan_time
    HAVING count(*) > 1"""

SCANNER_OVERLAP = f"""
    SELECT ip, list_sort(list_distinct(list(scanner))) AS scanners,
           CAST(count(DISTINCT scanner) AS INTEGER) AS n_scanners
    FROM (SELECT ip, scanner FROM ({UNION_ROWS}) UNION ALL SELECT ip, 'nmap' FROM ({OPEN_PORT_ROWS}))
    WHERE ip IS NOT NULL
    GROUP BY ip"""

HOST_EXPOSURE = f"""
    WITH u AS ({UNION_ROWS}),
         mh AS (SELECT ip, count(*) AS n FROM u WHERE ip IS NOT NULL AND risk_rank >= 2 GROUP BY ip),
         ep AS (SELECT ip, count(*) AS n
                FROM (SELECT DISTINCT ip, port, protocol FROM ({OPEN_PORT_ROWS}) WHERE ip IS NOT NULL)
                GROUP BY ip),
         mr AS (SELECT ip, CAST(max(risk_rank) AS INTEGER) AS max_rank FROM u WHERE ip IS NOT NULL GROUP BY ip),
         hosts AS (SELECT ip FROM mh UNION SELECT ip FROM ep)
    SELECT h.ip, coalesce(mh.n, 0) AS n_findings, mr.max_rank, coalesce(ep.n, 0) AS n_open_endpoints
    FROM hosts h LEFT JOIN mh ON h.ip = mh.ip LEFT JOIN ep ON h.ip = ep.ip LEFT JOIN mr ON h.ip = mr.ip"""

UNMATCHED_PORTS = f"""
    SELECT source_file, source_row, ip, port, protocol, vuln_name, risk_rank
    FROM ({NESSUS_ROWS}) f
    WHERE ip IS NOT NULL AND port > 0 AND protocol IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ({OPEN_PORT_ROWS}) o
                      WHERE o.ip = f.ip AND o.port = f.port AND o.protocol = f.protocol)"""

NUMBER_ROWS = f"""
    SELECT row_number() OVER (
               ORDER BY risk_rank DESC, ip IS NULL, {ipv4_value('ip')} IS NULL, {ipv4_value('ip')}, ip,
                        port NULLS LAST, vuln_name NULLS LAST, source_file, sheet NULLS LAST, source_row
           ) AS seq,
           scanner, source_file, sheet, source_row, ip, port, vuln_name, risk_rank
    FROM ({MEDIUM_HIGH_ROWS})"""

WITH_PLACEHOLDER = f"""
    WITH r AS (SELECT source_file, source_row, ip, vuln_name, risk_rank FROM ({RSAS_ROWS}) WHERE risk_rank >= 2),
         files AS (SELECT DISTINCT source_file FROM sheet_cells WHERE source_file LIKE '%/rsas/%')
    SELECT source_file, source_row, ip, vuln_name, risk_rank, CAST(NULL AS VARCHAR) AS note FROM r
    UNION ALL
    SELECT source_file, NULL, NULL, NULL, NULL, 'no medium or high findings'
    FROM files WHERE source_file NOT IN (SELECT source_file FROM r)"""

WEEKLY_HOST_RISK = f"""
    SELECT ip, CAST(date_trunc('week', scan_time) AS DATE) AS week_start, count(*) AS n_findings,
           count(*) FILTER (WHERE risk_rank = 4) AS n_critical, count(*) FILTER (WHERE risk_rank = 3) AS n_high,
           count(*) FILTER (WHERE risk_rank = 2) AS n_medium, count(DISTINCT source_file) AS n_scans
    FROM (SELECT ip, risk_rank, scan_time, source_file FROM ({NESSUS_ROWS})
          UNION ALL SELECT host, risk_rank, scan_time, source_file FROM ({AWVS_ROWS}))
    WHERE ip IS NOT NULL AND scan_time IS NOT NULL AND risk_rank >= 2
    GROUP BY ALL"""

REMEDIATION_BACKLOG = f"""
    WITH r AS (SELECT ip, port, protocol, vuln_name, risk_rank, scan_time, source_file
               FROM ({NESSUS_ROWS}) WHERE ip IS NOT NULL AND scan_time IS NOT NULL),
         l AS (SELECT ip, max(scan_time) AS latest_scan FROM r GROUP BY ip),
         f AS (SELECT r.ip, port, protocol, vuln_name, min(scan_time) AS first_seen, max(scan_time) AS last_seen,
                      CAST(max(CASE WHEN scan_time = latest_scan THEN risk_rank END) AS INTEGER) AS risk_rank,
                      count(DISTINCT source_file) AS n_scans
               FROM r JOIN l ON r.ip = l.ip
               GROUP BY r.ip, port, protocol, vuln_name)
    SELECT ip, port, protocol, vuln_name, risk_rank, first_seen, last_seen,
           CAST(date_diff('day', CAST(first_seen AS DATE), CAST(last_seen AS DATE)) AS INTEGER) AS age_days, n_scans
    FROM f WHERE risk_rank >= 2 AND first_seen < last_seen"""

SCAN_DELTA = f"""
    WITH t AS (SELECT * FROM ({NESSUS_ROWS}) WHERE scan_time IS NOT NULL),
         scans AS (SELECT source_file, min(scan_time) AS scan_time FROM t GROUP BY source_file),
         pf AS (SELECT source_file, ip, port, protocol, vuln_name, min(scan_time) AS file_scan
                FROM t WHERE risk_rank >= 2 GROUP BY ALL),
         marked AS (SELECT *, min(file_scan) OVER (PARTITION BY ip, port, protocol, vuln_name) >= file_scan AS is_new
                    FROM pf)
    SELECT s.source_file, s.scan_time, count(m.is_new) AS n_findings,
           count(*) FILTER (WHERE m.is_new) AS n_new, count(*) FILTER (WHERE NOT m.is_new) AS n_recurring
    FROM scans s LEFT JOIN marked m ON s.source_file = m.source_file GROUP BY s.source_file, s.scan_time"""

_CVSS = f"TRY_CAST({blank('cvss')} AS DOUBLE)"

RISK_VS_CVSS = f"""
    SELECT risk_rank, cvss_rank, count(*) AS n_rows, count(DISTINCT host) AS n_hosts,
           coalesce(risk_rank = cvss_rank, false) AS agrees
    FROM (SELECT {rank('risk')} AS risk_rank, {blank('host')} AS host,
                 CAST(CASE WHEN {_CVSS} = 0 THEN 0 WHEN {_CVSS} < 4.0 THEN 1 WHEN {_CVSS} < 7.0 THEN 2
                           WHEN {_CVSS} < 9.0 THEN 3 ELSE 4 END AS INTEGER) AS cvss_rank
          FROM nessus_findings
          WHERE {_CVSS} BETWEEN 0 AND 10)
    GROUP BY risk_rank, cvss_rank"""
