"""CVE identifiers from free-form text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CVE id: 'CVE-', a four-digit year, '-', four or more digits (case ignored).
CVE_PATTERN = r"(?i)CVE-[0-9]{4}-[0-9]{4,}"


def extract_cves(*texts: Column | str) -> Column:
    """Sorted, distinct, upper-cased CVE ids found in one or more texts.

    Separators, case and repeats in the text do not change the result; a null
    or id-free text contributes nothing and the result is never null.
    """
    found = None
    for t in texts:
        col = F.col(t) if isinstance(t, str) else t
        ids = F.coalesce(F.regexp_extract_all(col, F.lit(CVE_PATTERN), 0), F.array().cast("array<string>"))
        found = ids if found is None else F.concat(found, ids)
    return F.array_sort(F.array_distinct(F.transform(found, lambda x: F.upper(x))))
