"""Reference SQL for the per-scanner consolidation jobs, over the stored tables.

Each constant restates the main table a consolidation job returns in plain
SQL (DuckDB dialect); tests compare the Spark job with it.
"""

from __future__ import annotations

from scanfold.plans.findings_sql import AWVS_ROWS, CATALOG_ENTRIES, OPEN_PORT_ROWS, RSAS_ROWS
from scanfold.plans.sql_fragments import (
    blank,
    cves,
    file_name,
    label_zh,
    non_blank,
    plugin_key,
    port,
    protocol,
    rank,
    trim,
)

NESSUS_CONSOLIDATION = f"""
    SELECT f.source_file, f.source_row, {blank('f.host')} AS ip, {port('f.port')} AS port,
           {protocol('f.protocol')} AS protocol, f.plugin_key AS plugin_id, {blank('f.name')} AS vuln_name,
           {rank('f.risk')} AS risk_rank, f.risk AS risk_raw,
           coalesce({non_blank('f.description')}, c.cat_description) AS description,
           coalesce({non_blank('f.solution')}, c.cat_remediation) AS remediation,
           {cves('f.cve', 'c.cat_cve')} AS cves, {non_blank('f.plugin_output')} AS evidence, f.scan_time
    FROM (SELECT *, {plugin_key('plugin_id')} AS plugin_key FROM nessus_findings) f
    LEFT JOIN ({CATALOG_ENTRIES}) c ON f.plugin_key = c.plugin_key"""

RSAS_CONSOLIDATION = RSAS_ROWS

AWVS_WEB_SUMMARY = f"""
    SELECT url, CAST(max(risk_rank) AS INTEGER) AS risk_rank, {label_zh('max(risk_rank)')} AS risk_label,
           list_sort(list_distinct(list(vuln_name))) AS vuln_names,
           CASE WHEN len(list_distinct(list(evidence))) > 0
                THEN array_to_string(list_sort(list_distinct(list(evidence))), chr(10)) END AS evidence,
           count(*) AS n_records
    FROM ({AWVS_ROWS}) WHERE url IS NOT NULL GROUP BY url"""

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_SERIAL = r"^[0-9]+(\.[0-9]+)?$"

# Open-port sheet headers, in order of preference per field.
_PORT_SHEET_HEADERS = (
    ("ip", ("ip", "主机")),
    ("port", ("端口", "port")),
    ("service", ("服务", "service")),
    ("protocol", ("协议",)),
    ("found_at", ("发现时间",)),
)


def _port_sheet_rows() -> str:
    header = f"lower({trim('header')})"
    aggs = []
    for field, spellings in _PORT_SHEET_HEADERS:
        prio = " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(spellings))
        in_list = ", ".join(f"'{s}'" for s in spellings)
        aggs.append(
            f"arg_min(v, (CASE h {prio} END) * 1000000 + col_index) "
            f"FILTER (WHERE h IN ({in_list}) AND v IS NOT NULL) AS {field}"
        )
    return f"""
        SELECT source_file, source_row, {', '.join(aggs)}
        FROM (SELECT source_file, sheet, source_row, col_index, {header} AS h, {blank('value')} AS v
              FROM sheet_cells WHERE source_row > 1 AND {file_name('source_file')} LIKE '%开放端口%')
        GROUP BY source_file, sheet, source_row"""


_SHEET_TIME = f"""
    CASE WHEN regexp_full_match(found_at, '{_TIME_TEXT}') THEN TRY_CAST(found_at AS TIMESTAMP)
         WHEN regexp_full_match(found_at, '{_DAY_SERIAL}')
         THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(found_at AS DOUBLE) * 86400) AS BIGINT))
    END"""

NMAP_PORT_SURVEY = f"""
    SELECT ip, port, protocol, service, discovered_at, source_file, CAST(host_index AS BIGINT) AS source_row
    FROM ({OPEN_PORT_ROWS})
    UNION ALL
    SELECT ip, {port('port')}, upper(protocol), service, {_SHEET_TIME}, source_file, source_row
    FROM ({_port_sheet_rows()})"""
