"""Bilingual, ordered risk levels.

Scanners report severity as free text in Chinese or English with varying
case and padding. Every comparison goes through an integer rank, never the
label text: as strings 'Medium' sorts above 'Critical' and '低' above '中'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfold.functions.text import utrim

# Recognized spellings per rank (matched after trimming, case ignored).
RISK_SPELLINGS: dict[int, tuple[str, ...]] = {
    4: ("critical", "严重"),
    3: ("high", "高", "高危"),
    2: ("medium", "中", "中危"),
    1: ("low", "低", "低危"),
    0: ("none", "info", "informational", "信息"),
}

# Labels per rank in English and Chinese.
LABELS_EN = {4: "Critical", 3: "High", 2: "Medium", 1: "Low", 0: "None"}
LABELS_ZH = {4: "严重", 3: "高", 2: "中", 1: "低", 0: "信息"}

MEDIUM, CRITICAL = 2, 4


def rank_of(level: str) -> int:
    """Rank of a threshold given in either language; unknown levels raise."""
    key = level.strip().lower() if level is not None else None
    for rank, spellings in RISK_SPELLINGS.items():
        if key in spellings:
            return rank
    raise ValueError(f"unknown risk level: {level!r}")


def risk_rank(c: Column | str) -> Column:
    """Integer rank 0..4 of a risk text; null for unknown or missing text."""
    key = F.lower(utrim(F.col(c) if isinstance(c, str) else c))
    expr = None
    for rank, spellings in RISK_SPELLINGS.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.cast("int")


def _label(rank: Column | str, labels: dict[int, str]) -> Column:
    r = F.col(rank) if isinstance(rank, str) else rank
    expr = None
    for k, v in labels.items():
        expr = F.when(r == k, F.lit(v)) if expr is None else expr.when(r == k, F.lit(v))
    return expr


def risk_label_zh(rank: Column | str) -> Column:
    """Chinese label of a rank: 严重, 高, 中, 低, 信息; null for null."""
    return _label(rank, LABELS_ZH)


def risk_label_en(rank: Column | str) -> Column:
    """English label of a rank: Critical, High, Medium, Low, None; null for null."""
    return _label(rank, LABELS_EN)


def risk_label(rank: Column | str, lang: str = "zh") -> Column:
    """Label of a rank in Chinese (``lang='zh'``) or English (``lang='en'``)."""
    if lang not in ("zh", "en"):
        raise ValueError(f"unknown label language: {lang!r}")
    return risk_label_zh(rank) if lang == "zh" else risk_label_en(rank)
