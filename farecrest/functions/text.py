"""Text column functions: accent folding, canonical keys, whitespace cleanup.

All of these are built-in Spark expressions (translate, regexp_replace, lower),
so they stay inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_HANGUL = range(0xAC00, 0xD7A4)  # syllables; decomposing them or not compares alike


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """What compatibility decomposition without combining marks makes of each character.

    Characters that become one other character, those characters, then as keys of
    the first string only the ones that vanish; and the characters that become
    several, such as ligatures.
    """
    src, dst, drop, several = [], [], [], {}
    for cp in range(0xA0, sys.maxunicode + 1):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFKD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if base == ch or cp in _HANGUL:
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif base:
            several[ch] = base
        else:
            drop.append(ch)
    return "".join(src) + "".join(drop), "".join(dst), several


def _character_class(chars: list[str]) -> str:
    """A pattern class of the given characters, as ranges."""
    points, ranges = sorted(map(ord, chars)), []
    for cp in points:
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    return "[" + "".join(f"\\x{{{lo:x}}}-\\x{{{hi:x}}}" for lo, hi in ranges) + "]"


def fold_accents(col: Column) -> Column:
    """Decompose and drop combining marks (é -> e, Ñ -> N, ﬁ -> fi); case is kept.

    Plain ASCII texts have as many bytes as characters and stay as they are. Only texts
    with a character that becomes several are taken apart.
    """
    plain = F.octet_length(col) == F.char_length(col)
    src, dst, several = _fold_tables()
    table = F.from_json(F.lit(json.dumps(several)), "map<string,string>")
    expanded = F.array_join(F.transform(F.split(col, ""), lambda c: F.coalesce(F.element_at(table, c), c)), "")
    single = F.when(col.rlike(_character_class(list(several))), expanded).otherwise(col)
    return F.when(plain, col).otherwise(F.translate(F.regexp_replace(single, r"\p{M}+", ""), src, dst))


def trim_unicode(col: Column) -> Column:
    """Trim any Unicode whitespace at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, r"^(?U)\s+|(?U)\s+$", "")


def fold(col: Column) -> Column:
    """Accent- and case-insensitive form of a text, trimmed: 'Medellín ' -> 'medellin'."""
    return trim_unicode(F.lower(fold_accents(col)))


def canonical_key(col: Column) -> Column:
    """Comparable key of a header or domain value.

    Accents dropped, lower case, runs of whitespace, '-', '.' or '/' become '_',
    every other character outside a-z, 0-9 and '_' is dropped, runs of '_'
    collapse and '_' is trimmed at both ends. NULL gives ''.
    """
    key = F.lower(fold_accents(F.coalesce(col, F.lit(""))))
    key = F.regexp_replace(key, r"(?U)[\s\-./]+", "_")
    key = F.regexp_replace(key, r"[^a-z0-9_]", "")
    key = F.regexp_replace(key, r"_+", "_")
    return F.regexp_replace(key, r"^_|_$", "")


def clean_text(col: Column) -> Column:
    """Collapse whitespace runs to one space and trim; empty text is NULL.

    Case and accents are kept.
    """
    collapsed = F.trim(F.regexp_replace(col, r"(?U)\s+", " "))
    return F.when(collapsed != "", collapsed)
