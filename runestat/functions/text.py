"""Column expressions that turn scraped HTML into normalised keyword text.

Everything here builds on built-in Spark SQL functions, so the work stays in
the JVM and inside whole-stage code generation.  The one exception is the rare
text holding an entity other than the common few, which goes through Python's
HTML5 unescaper in Arrow batches.  The steps follow the order in which a browser-like reader would see the
keyword block:

1. find the first ``<p>`` element whose ``class`` attribute holds a given token,
2. turn ``<br>`` tags into spaces and drop every other tag, keeping its text,
3. decode HTML entities (named and numeric),
4. lower-case, delete commas, collapse whitespace runs and trim.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Whitespace that separates keywords: space, tab, CR, LF, FF, VT and no-break space.
WHITESPACE_CLASS = "[ \\t\\r\\n\\f\\x0B\\u00A0]"

# The entities that scraped pages use most, with the text each stands for;
# '&amp;' must stay last.
COMMON_ENTITIES = [
    ("&nbsp;", "\u00a0"),
    ("&#39;", "'"),
    ("&quot;", '"'),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&apos;", "'"),
    ("&amp;", "&"),
]
COMMON_ENTITY_PATTERN = "&(?:nbsp|#39|quot|lt|gt|apos|amp);"


def _element_pattern(tag: str, css_class: str) -> str:
    """Java regex for the first ``<tag ... class="... css_class ...">`` element.

    Group 1 holds ``>`` followed by the element's content, up to the next closing
    tag, so an empty element still yields a non-empty match (``>``) and a miss
    yields the empty string.  Tag and attribute names match in any case; the class
    token matches exactly, as one whitespace-separated token of a single- or
    double-quoted value.
    """
    t = re.escape(tag)
    tok = re.escape(css_class)
    ws = "[ \\t\\r\\n\\f]"
    value = f"(?:\"[^\"]*+\"|'[^']*+'|[^>\"' \\t\\r\\n\\f]++)"
    dq = f'"(?:[^"]*?{ws})?{tok}(?:{ws}[^"]*)?"'
    sq = f"'(?:[^']*?{ws})?{tok}(?:{ws}[^']*)?'"
    return (
        f"(?s)(?i:<{t})(?:{ws}++(?!(?i:class){ws}*=)[^=>\"' \\t\\r\\n\\f]++(?:{ws}*+={ws}*+{value})?+)*+"
        f"{ws}++(?i:class){ws}*={ws}*(?:{dq}|{sq})(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+(>.*?)(?i:</{t}{ws}*>)"
    )


# Comments and script/style blocks hold no elements, though their text may look like markup.
NON_MARKUP = "(?is)<!--.*?-->|<script\\b[^>]*>.*?</script\\s*>|<style\\b[^>]*>.*?</style\\s*>"


def element_inner_html(html_col: Column, tag: str = "p", css_class: str = "powerstat") -> Column:
    """Inner HTML of the first matching element; null when there is none.

    Comments and script or style blocks are removed first, so markup-like text
    inside them is never taken for the element.
    """
    visible = F.regexp_replace(html_col, NON_MARKUP, "")
    hit = F.regexp_extract(visible, _element_pattern(tag, css_class), 1)
    return F.substr(F.nullif(hit, F.lit("")), F.lit(2))


# The rest of a tag after its name; a ``>`` within a quoted attribute value doesn't end it.
TAG_REST = "(?:[^>=]++|=\\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>"


def opening_tag(tag: str) -> str:
    """Java regex for an opening ``<tag>``, in any case and with any attributes."""
    return f"(?i:<{re.escape(tag)})(?=[ \\t\\r\\n\\f/>]){TAG_REST}"


def closing_tag(tag: str) -> str:
    """Java regex for ``</tag>`` in any case."""
    return f"(?i:</{re.escape(tag)}[ \\t\\r\\n\\f]*>)"


def elements_inner_html(html_col: Column, tag: str) -> Column:
    """Inner HTML of every ``tag`` element, in document order, each up to the next closing tag.

    As in :func:`element_inner_html`, an element may begin inside one that
    isn't closed, and comments and script or style blocks hold none.
    """
    visible = F.regexp_replace(html_col, NON_MARKUP, "")
    return F.regexp_extract_all(visible, F.lit(f"(?s){opening_tag(tag)}(?=(.*?){closing_tag(tag)})"), F.lit(1))


def strip_tags(fragment: Column) -> Column:
    """Replace ``<br>`` tags by a space and delete all other tags and comments."""
    no_comments = F.regexp_replace(fragment, "(?s)<!--.*?-->", "")
    with_breaks = F.regexp_replace(no_comments, f"(?i)<br\\b{TAG_REST}", " ")
    return F.regexp_replace(with_breaks, f"</?[A-Za-z]{TAG_REST}", "")


def _make_unescape_udf():
    # Built inside a function so the UDF is shipped to executors by value: it
    # needs only the standard library and pandas there, not this package.
    def unescape(values: pd.Series) -> pd.Series:
        return values.map(html.unescape, na_action="ignore")

    return F.pandas_udf(unescape, StringType())


unescape_html = _make_unescape_udf()
unescape_html.__doc__ = "Arrow-batched ``html.unescape`` for text with uncommon entities."


def needs_full_unescape(text: Column) -> Column:
    """True when ``text`` holds an ``&`` that is not one of the common entities."""
    return F.regexp_replace(text, COMMON_ENTITY_PATTERN, "").contains("&")


def decode_common_entities(text: Column) -> Column:
    """Replace the common entities, ``&amp;`` last, so nothing is decoded twice."""
    out = text
    for entity, char in COMMON_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def decode_entities(text: Column) -> Column:
    """Decode HTML entities (named and numeric) with HTML5 rules.

    Text whose only entities are the common ones is decoded in the JVM; any
    other ``&`` sends the value through :data:`unescape_html`.  Other rows pass
    null to Python, so they cost almost nothing there.  ``text`` should be a
    plain column reference: it is read several times.
    """
    rare = F.when(needs_full_unescape(text), text)
    return F.coalesce(unescape_html(rare), decode_common_entities(text))


def single_spaced(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim both ends."""
    return F.regexp_replace(F.regexp_replace(text, WHITESPACE_CLASS + "+", " "), "^ | \\z", "")


def normalize_keywords(text: Column) -> Column:
    """Lower-case, delete commas, collapse whitespace runs to one space, trim."""
    return single_spaced(F.translate(F.lower(text), ",", ""))


def keyword_block(html_col: Column, tag: str = "p", css_class: str = "powerstat") -> Column:
    """Text of the first ``tag.css_class`` element with tags removed, entities not yet decoded."""
    return strip_tags(element_inner_html(html_col, tag, css_class))


def with_keyword_text(
    df: DataFrame, html_col: str, out_col: str = "keyword_text", tag: str = "p", css_class: str = "powerstat"
) -> DataFrame:
    """Add ``out_col``: the normalised keyword string of the first ``tag.css_class`` element.

    Null when the element is missing, ``''`` when it holds no text.  The
    stripped block is its own projection, so the entity-decoding steps that
    read it share one evaluation per row.
    """
    block = "_kw_block"
    staged = df.withColumn(block, keyword_block(F.col(html_col), tag, css_class))
    return staged.withColumn(out_col, normalize_keywords(decode_entities(F.col(block)))).drop(block)


def split_keywords(text: Column, separator: str = " ") -> Column:
    """Keyword list of a normalised keyword string; empty for null or ``''``."""
    empty = F.array().cast("array<string>")
    return F.when(text.isNull() | (text == ""), empty).otherwise(F.split(text, separator, -1))


def split_on_spaces(line: Column) -> Column:
    """Pieces of a line split at single spaces (U+0020), empty pieces dropped."""
    return F.array_remove(F.split(line, " ", -1), "")
