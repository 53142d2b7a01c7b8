"""Column expressions for parsing URLs and raw HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.llm.expressions import ascii_lower, null_to_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,32};"
_DECLARED_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][a-z_-]*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment; empty if the URL is null or lacks `://`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def visible_text(html: Column) -> Column:
    """Strip HTML markup, replacing each script, style, comment, tag and entity with a space."""
    return F.regexp_replace(html, _MARKUP, " ")


def declared_language(html: Column) -> Column:
    """Extract the `lang` attribute of the `<html>` element, or null if it is missing."""
    return F.nullif(F.regexp_extract(html, _DECLARED_LANGUAGE, 1), F.lit(""))
