"""Tokenising descriptions and the quoted list text used in exchange files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single-token pattern: keeps c++, c#, node.js, .net and spring-boot whole, splits on '/' and spaces.
TOKEN_PATTERN = r"(?i:\.net\b)|[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*[+#]*"


def tokens(text: Column) -> Column:
    """All successive leftmost pattern matches of a text; null text gives null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


# An item of list text: single or double quotes, with a backslash before a quote or backslash inside.
LIST_ITEM = r"""'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+\""""


def list_to_text(arr: Column) -> Column:
    """``['a', 'b']`` style text of a string array; a null array gives null."""
    def quoted(x: Column) -> Column:
        return F.concat(F.lit("'"), F.regexp_replace(x, r"([\\'])", r"\\$1"), F.lit("'"))

    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(arr, quoted), ", "), F.lit("]")))


def list_literal(arr: Column) -> Column:
    """Like ``list_to_text``, with double quotes around items that hold an apostrophe, as other tools write such lists."""
    def quoted(x: Column) -> Column:
        return F.when(x.contains("'"), F.concat(F.lit('"'), F.regexp_replace(x, r'([\\"])', r"\\$1"), F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.regexp_replace(x, r"(\\)", r"\\$1"), F.lit("'")))

    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(arr, quoted), ", "), F.lit("]")))


def text_to_list(text: Column) -> Column:
    """Parse list text back to an array; text that is not wholly a list of quoted items gives null."""
    skeleton = F.regexp_replace(F.regexp_replace(text, LIST_ITEM, "q"), r"q\s*,\s*(?=q)", "")
    items = F.regexp_extract_all(text, F.lit(LIST_ITEM), F.lit(0))
    plain = F.transform(items, lambda x: F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"\\([\s\S])", "$1"))
    return F.when(skeleton.rlike(r"^\s*\[\s*q?\s*\]\s*\z"), plain)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included, unlike ``trim``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def quoted_items(text: Column) -> Column:
    """Every single-quoted item of a serialised list, in order (``['a', 'b']`` gives a, b)."""
    return F.regexp_extract_all(text, F.lit(r"'([^']+)'"), 1)


def location_part(loc: Column, index: int) -> Column:
    """Element ``index`` (0 country, 1 city) of a location pair; out of range gives null."""
    return F.get(loc, index)
