"""Comment markup documents: an XML head ending in </source>, then <d p="...">text</d>
elements, then </i>.  Everything is regular-expression work inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEAD = r"(?s)^.*?</source>"
CLOSE_ROOT = r"</i>"
OPEN_TAG = r"<d\b[^>]*>"
TRUNCATED_OPEN_TAG = r"<d\b[^>]*$"
# A complete comment element: attribute p, then the text, then the closing tag.
ELEMENT = r'(?s)<d p="([^"]*)">(.*?)</d>'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def markup_text(xml) -> Column:
    """Plain comment text: every element's content followed by a newline.

    The head up to </source> and the closing </i> are removed, opening tags are
    removed and each closing tag becomes a newline.  Entities stay as written and
    nothing is trimmed.  In a truncated document the unfinished trailing text is
    kept without its opening tag.
    """
    x = _col(xml)
    x = F.regexp_replace(x, HEAD, "")
    x = F.regexp_replace(x, CLOSE_ROOT, "")
    x = F.regexp_replace(x, OPEN_TAG, "")
    x = F.regexp_replace(x, TRUNCATED_OPEN_TAG, "")
    return F.replace(x, F.lit("</d>"), F.lit("\n"))


def comment_count(xml) -> Column:
    """Number of complete comments: occurrences of '</d>'."""
    return F.regexp_count(_col(xml), F.lit("</d>")).cast("bigint")


def comment_fields(xml) -> Column:
    """Array of the p attributes of the complete comment elements, in order."""
    return F.regexp_extract_all(_col(xml), F.lit(ELEMENT), 1)


def comment_texts(xml) -> Column:
    """Array of the texts of the complete comment elements, in order."""
    return F.regexp_extract_all(_col(xml), F.lit(ELEMENT), 2)


def decode_entities(text) -> Column:
    """Decode the five XML entities; &amp; last so '&amp;lt;' becomes '&lt;'."""
    t = _col(text)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                         ("&amp;", "&")):
        t = F.replace(t, F.lit(entity), F.lit(char))
    return t
