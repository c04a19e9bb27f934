"""Column expressions: risk ranks, text clean-up, ports, URLs, CVEs."""

from scanfold.functions.cves import extract_cves
from scanfold.functions.network import (
    coerce_fields,
    epoch_seconds_to_timestamp,
    ipv4_value,
    normalize_protocol,
    parse_port,
    protocol_from_port,
    redact_ipv4,
    url_host,
    url_port,
    url_scheme,
)
from scanfold.functions.risk import rank_of, risk_label, risk_label_en, risk_label_zh, risk_rank
from scanfold.functions.text import (
    blank_or_na_to_null,
    blank_to_null,
    file_name,
    normalize_plugin_id,
    source_label,
    trim_header,
    utrim,
)

__all__ = [
    "blank_or_na_to_null",
    "blank_to_null",
    "coerce_fields",
    "epoch_seconds_to_timestamp",
    "extract_cves",
    "file_name",
    "ipv4_value",
    "normalize_plugin_id",
    "normalize_protocol",
    "parse_port",
    "protocol_from_port",
    "rank_of",
    "redact_ipv4",
    "risk_label",
    "risk_label_en",
    "risk_label_zh",
    "risk_rank",
    "source_label",
    "trim_header",
    "url_host",
    "url_port",
    "url_scheme",
    "utrim",
]
