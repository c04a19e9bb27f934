"""Ports, protocols, URLs and IP addresses as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfold.functions.text import utrim


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_port(c: Column | str) -> Column:
    """Port from raw text: the leading ASCII digits of the trimmed value.

    '80.0' -> 80, '443/tcp' -> 443; 'N/A', '' and anything above 65535 -> null.
    """
    digits = F.regexp_extract(utrim(_col(c)), r"^([0-9]+)", 1)
    value = F.when(digits != "", digits).try_cast("bigint")
    return F.when(value <= 65535, value).cast("int")


def normalize_protocol(c: Column | str) -> Column:
    """Protocol upper-cased and trimmed; blank is null."""
    t = F.upper(utrim(_col(c)))
    return F.when(t != "", t)


def protocol_from_port(protocol: Column | str, port_raw: Column | str) -> Column:
    """Protocol, falling back to a '/tcp' or '/udp' suffix of the raw port."""
    suffix = F.upper(F.regexp_extract(utrim(_col(port_raw)), r"(?i)/(tcp|udp)$", 1))
    return F.coalesce(normalize_protocol(protocol), F.when(suffix != "", suffix))


# scheme://[userinfo@]host[:port]... ; host may be a bracketed IPv6 literal.
_URL = r"^([A-Za-z]+)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]+))?"


def url_scheme(url: Column | str) -> Column:
    """Lower-cased scheme of a trimmed URL, null without 'scheme://'."""
    s = F.regexp_extract(utrim(_col(url)), _URL, 1)
    return F.when(s != "", F.lower(s))


def url_host(url: Column | str) -> Column:
    """Host of a URL without name resolution; IPv6 brackets removed."""
    t = utrim(_col(url))
    matched = F.regexp_extract(t, _URL, 1) != ""
    host = F.regexp_extract(t, _URL, 2)
    host = F.regexp_replace(host, r"^\[(.*)\]$", "$1")
    return F.when(matched, host)


def url_port(url: Column | str) -> Column:
    """Explicit URL port, else 443 for https and 80 for http, else null."""
    t = utrim(_col(url))
    scheme = F.lower(F.regexp_extract(t, _URL, 1))
    explicit = F.regexp_extract(t, _URL, 3)
    default = F.when(scheme == "https", F.lit(443)).when(scheme == "http", F.lit(80))
    return F.when(scheme != "", F.coalesce(F.when(explicit != "", explicit).try_cast("int"), default))


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Four dotted octets (each at most 255) not embedded in a longer digit/dot run.
IPV4_PATTERN = rf"(?<![0-9.])({_OCTET}\.{_OCTET})\.{_OCTET}\.{_OCTET}(?![0-9.])"


def redact_ipv4(c: Column | str) -> Column:
    """Keep the first two IPv4 octets and mask the rest: 192.0.2.17 -> 192.0.*.*."""
    return F.regexp_replace(_col(c), IPV4_PATTERN, "$1.*.*")


_IPV4_EXACT = rf"^({_OCTET})\.({_OCTET})\.({_OCTET})\.({_OCTET})$"


def ipv4_value(c: Column | str) -> Column:
    """Numeric value of a dotted IPv4 address, null for anything else."""
    col = _col(c)
    ok = col.rlike(_IPV4_EXACT)
    parts = [F.regexp_extract(col, _IPV4_EXACT, i).cast("bigint") for i in range(1, 5)]
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a zone-less timestamp holding the UTC wall clock."""
    return F.timestamp_add("SECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def coerce_fields(port: Column | str, protocol: Column | str, time: Column | str | None = None) -> Column:
    """struct(port, protocol, time): the port as 0-65535 from its leading digits, the
    protocol upper-cased (or taken from a '/tcp' or '/udp' port suffix), and the
    time as a zone-less timestamp (text parsed, epoch seconds converted); malformed
    values become null."""
    fields = [parse_port(port).alias("port"), protocol_from_port(protocol, port).alias("protocol")]
    if time is not None:
        t = _col(time)
        text = utrim(t.cast("string"))
        seconds = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
        parsed = F.coalesce(epoch_seconds_to_timestamp(seconds), text.try_cast("timestamp_ntz"))
        fields.append(parsed.alias("time"))
    return F.struct(*fields)
