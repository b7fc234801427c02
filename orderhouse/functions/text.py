"""Comparing text without regard to case and accents."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache
def _accented() -> tuple[str, str]:
    """All characters that are a letter with combining marks, and these letters."""
    pairs = []
    for code in range(128, sys.maxunicode):
        first, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(unicodedata.combining(m) for m in marks) and not unicodedata.combining(first):
            pairs.append((chr(code), first))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def fold_text(column: str | Column) -> Column:
    """Lower case, without accents and outer spaces; equal results mean the same text but for these."""
    plain = F.translate(F.regexp_replace(F.trim(column), r"\p{M}+", ""), *_accented())
    return F.lower(plain)


def recode_folded(column: str | Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Replace values that match a pair's first text when folded; others stay exactly as they are."""
    value = F.col(column) if isinstance(column, str) else column
    folded, out = fold_text(value), F.when(F.lit(False), value)
    for old, new in pairs:
        out = out.when(folded == fold_text(F.lit(old)), F.lit(new))
    return out.otherwise(value)
