"""Elements of fetched pages, found by a mark in their opening tag.

An element ends where its own tag closes: closing tags of elements of the same
name inside it are counted. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


ANY_TAG = "[A-Za-z][A-Za-z0-9-]*"


def _opening(mark: str, tag: str = ANY_TAG) -> str:
    return rf"<({tag})\b[^>]*{mark}[^>]*>"


def _content(html: Column, mark: str, tag: str = ANY_TAG) -> Column:
    """HTML inside the first element with ``mark``; null where there is none or it never closes."""
    found = F.struct(*[F.regexp_extract(html, f"(?s){_opening(mark, tag)}(.*)", i).alias(name)
                       for i, name in ((1, "tag"), (2, "rest"))])

    def cut(e: Column) -> Column:
        # Every piece but the last one ends with a closing tag of this name.
        return F.struct(e["tag"].alias("tag"), F.split(
            e["rest"], F.concat(F.lit("(?i)</"), e["tag"], F.lit(r"\s*>")), F.lit(-1)).alias("pieces"))

    def closed(e: Column) -> Column:
        nested = F.concat(F.lit("(?i)<"), e["tag"], F.lit(r"(?=[\s>])"))
        end = F.aggregate(
            F.slice(e["pieces"], F.lit(1), F.size(e["pieces"]) - 1),
            F.struct(F.lit(1).alias("open"), F.lit(0).alias("used")),
            lambda at, piece: F.when(at["open"] == 0, at).otherwise(F.struct(
                (at["open"] - 1 + F.regexp_count(piece, nested)).alias("open"), (at["used"] + 1).alias("used"))),
            lambda at: F.when(at["open"] == 0, at["used"]))
        # Joined by a closing tag again, as elements inside may be looked up next.
        closing = F.concat(F.lit("</"), e["tag"], F.lit(">"))
        return F.call_function("array_join", F.slice(e["pieces"], F.lit(1), end), closing)

    return F.transform(F.transform(F.array(found), cut), closed)[0]


def plain_text(html: Column) -> Column:
    """``html`` without its tags, trimmed."""
    return F.btrim(F.regexp_replace(html, r"<[^>]*>", ""))


def element_html(html: str | Column, mark: str, tag: str = ANY_TAG) -> Column:
    """HTML inside the first ``tag`` element whose opening tag matches the pattern
    ``mark``; '' when it is absent or never closed."""
    c = F.col(html) if isinstance(html, str) else html
    return F.coalesce(_content(c, mark, tag), F.when(c.isNotNull(), ""))


def element_text(html: str | Column, mark: str, tag: str = ANY_TAG) -> Column:
    """Text of the first element with ``mark``, nested tags removed and trimmed."""
    return plain_text(element_html(html, mark, tag))


def elements_html(html: str | Column, mark: str) -> Column:
    """HTML inside each element with ``mark``, in page order, also of those that
    lie in one another. Elements that never close are left out."""
    c = F.col(html) if isinstance(html, str) else html
    opening = _opening(mark)

    def content(parts: Column, part: Column, i: Column) -> Column:
        # The element ends in its own part, unless another marked one lies inside.
        from_here = F.array_join(F.slice(parts, i + 1, F.size(parts)), "")
        return F.when(part.rlike(f"^{opening}"), F.coalesce(_content(part, mark), _content(from_here, mark)))

    parts = F.array(F.split(c, f"(?={opening})", -1))
    return F.transform(parts, lambda all_: F.array_compact(
        F.transform(all_, lambda part, i: content(all_, part, i))))[0]
