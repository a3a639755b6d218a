"""Regular-expression matches inside whole texts, with their places, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def rewrite_matches(text: Column, pattern: str, rewrite: Callable[[Column], Column]) -> Column:
    """``text`` with each match of ``pattern`` replaced by ``rewrite(match)``.

    The pattern must not match the empty string.  Texts without a match are scanned once.
    """
    around = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), rewrite)
    joined = F.array_join(F.zip_with(around, found, lambda a, m: F.concat(a, F.coalesce(m, F.lit("")))), "")
    return F.when(F.rlike(text, F.lit(pattern)), joined).otherwise(text)


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of ``(start, end, value)``.

    ``start`` and ``end`` (exclusive) are code points of the whole match; ``value`` is the text of
    ``group``.  The text between matches gives their places.
    """
    around = F.split(text, pattern, -1)
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    sized = F.arrays_zip(F.transform(around, lambda a: F.length(a)).alias("gap"),
                         F.transform(whole, lambda m: F.length(m)).alias("size"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    placed = F.aggregate(
        F.filter(sized, lambda m: m["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + m["size"]).alias("at"),
            F.array_append(a["spans"], F.struct((a["at"] + m["gap"]).alias("start"),
                                                (a["at"] + m["gap"] + m["size"]).alias("end"),
                                                m["value"].alias("value"))).alias("spans")),
        lambda a: a["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), placed).otherwise(none)
