"""SQL text fragments shared by the reference queries of the jobs.

The reference queries restate, in plain SQL over the stored tables, what
each job returns. Tests run them on DuckDB and compare the results with the
Spark jobs. These helpers spell out the recurring rules (trimming, risk
ranks, ports, URL parts, CVE ids, header matching) once.
"""

from __future__ import annotations

# Unicode White_Space characters, as an RE2 character class.
WS = r"[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WS_OR_BOM = r"(?:[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\x{feff})"

# scheme://[userinfo@]host[:port]; the host may be a bracketed IPv6 literal.
URL_RE = r"^([A-Za-z]+)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]+))?"

_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

# Risk spellings and their ranks (matched trimmed, case ignored).
RANKS = (
    ("critical", 4), ("严重", 4),
    ("high", 3), ("高", 3), ("高危", 3),
    ("medium", 2), ("中", 2), ("中危", 2),
    ("low", 1), ("低", 1), ("低危", 1),
    ("none", 0), ("info", 0), ("informational", 0), ("信息", 0),
)
LABEL_ZH = ((4, "严重"), (3, "高"), (2, "中"), (1, "低"), (0, "信息"))
LABEL_EN = ((4, "Critical"), (3, "High"), (2, "Medium"), (1, "Low"), (0, "None"))

# Workbook header spellings per field, in order of preference.
SHEET_HEADERS = (
    ("ip", ("IP", "主机", "IP地址")),
    ("port", ("端口", "端口号", "Port")),
    ("protocol", ("协议", "Protocol")),
    ("vuln_name", ("漏洞名称", "Vulnerability")),
    ("risk", ("风险等级", "危险程度", "Risk", "风险级别")),
    ("description", ("漏洞说明", "详细描述", "Description")),
    ("remediation", ("加固建议", "解决办法", "Solution")),
    ("cve", ("CVE", "CVE编号")),
    ("service", ("服务", "Service")),
    ("found_at", ("发现时间",)),
)


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    """Trimmed text, null when empty."""
    return f"nullif({trim(x)}, '')"


def non_blank(x: str) -> str:
    """The untrimmed text, null when it is only white space."""
    return f"CASE WHEN {trim(x)} <> '' THEN {x} END"


def rank(x: str) -> str:
    whens = " ".join(f"WHEN '{s}' THEN {r}" for s, r in RANKS)
    return f"(CASE lower({trim(x)}) {whens} END)"


def label_zh(r: str) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in LABEL_ZH)
    return f"(CASE {r} {whens} END)"


def label_en(r: str) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in LABEL_EN)
    return f"(CASE {r} {whens} END)"


def port(x: str) -> str:
    digits = f"regexp_extract({trim(x)}, '^[0-9]+')"
    return f"(CASE WHEN TRY_CAST(nullif({digits}, '') AS HUGEINT) <= 65535 THEN CAST({digits} AS INTEGER) END)"


def protocol(x: str) -> str:
    return f"upper({blank(x)})"


def plugin_key(x: str) -> str:
    return f"nullif(regexp_replace({trim(x)}, '\\.0$', ''), '')"


def cves(*texts: str) -> str:
    parts = [f"coalesce(regexp_extract_all(upper({t}), 'CVE-[0-9]{{4}}-[0-9]{{4,}}'), [])" for t in texts]
    joined = parts[0] if len(parts) == 1 else f"list_concat({', '.join(parts)})"
    return f"list_sort(list_distinct({joined}))"


def url_scheme(u: str) -> str:
    return f"lower(nullif(regexp_extract({trim(u)}, '{URL_RE}', 1), ''))"


def url_host(u: str) -> str:
    t = trim(u)
    host = f"regexp_replace(regexp_extract({t}, '{URL_RE}', 2), '^\\[(.*)\\]$', '\\1')"
    return f"(CASE WHEN regexp_extract({t}, '{URL_RE}', 1) <> '' THEN {host} END)"


def url_port(u: str) -> str:
    t = trim(u)
    scheme = f"lower(regexp_extract({t}, '{URL_RE}', 1))"
    explicit = f"TRY_CAST(nullif(regexp_extract({t}, '{URL_RE}', 3), '') AS INTEGER)"
    default = f"CASE {scheme} WHEN 'https' THEN 443 WHEN 'http' THEN 80 END"
    return f"(CASE WHEN {scheme} <> '' THEN coalesce({explicit}, {default}) END)"


def file_name(x: str) -> str:
    return f"regexp_extract({x}, '[^/]*$')"


def ipv4_value(x: str) -> str:
    parts = " + ".join(
        f"CAST(regexp_extract({x}, '{IPV4_RE}', {i}) AS BIGINT) * {256 ** (4 - i)}" for i in range(1, 5)
    )
    return f"(CASE WHEN regexp_full_match({x}, '{IPV4_RE}') THEN {parts} END)"


def resolve_sheet(where: str, fields: tuple[str, ...], na_is_null: bool) -> str:
    """SELECT of one wide record per sheet row (row 1 is the header row)."""
    value = blank("value")
    if na_is_null:
        value = f"CASE WHEN lower({trim('value')}) <> 'n/a' THEN {value} END"
    header = f"lower(regexp_replace(header, '^{WS_OR_BOM}+|{WS_OR_BOM}+$', '', 'g'))"
    aggs = []
    for field, spellings in SHEET_HEADERS:
        if field not in fields:
            continue
        lows = [s.lower() for s in spellings]
        prio = " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(lows))
        in_list = ", ".join(f"'{s}'" for s in lows)
        aggs.append(
            f"arg_min(v, (CASE h {prio} END) * 1000000 + col_index) "
            f"FILTER (WHERE h IN ({in_list}) AND v IS NOT NULL) AS {field}"
        )
    return f"""
        SELECT source_file, sheet, source_row, {', '.join(aggs)}
        FROM (SELECT source_file, sheet, source_row, col_index, {header} AS h, {value} AS v
              FROM sheet_cells WHERE source_row > 1 AND ({where}))
        GROUP BY source_file, sheet, source_row"""
