"""Column expressions for text sanitization, word splitting and URL parsing, shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is the space character and U+0009 to U+000D, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def url_host(url: Column) -> Column:
    """Extract the lowercase host of a URL, without user info or port, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL path (``news`` for ``/news/2026/a.html``), or null if there is none."""
    return F.nullif(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function for every element, and the optimizer may inline
    an aliased column there. Lambda variables are the only references that it never inlines.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
