"""Extraction of visible text and the declared language from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from delaycast.functions.columns import ColumnOrName, as_column

# An unclosed element matches to the end of the page, so the regex never rescans the remainder.
_INVISIBLE_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|noscript|template)\b.*?(?:</\1\s*>|\z))"
)
_BOILERPLATE_PATTERN = r"(?is)<(nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[a-zA-Z/!?][^<>]*+>|&#?\w++;"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<html\b[^<>]*?\sxml:lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def extract_visible_text(html: ColumnOrName) -> Column:
    """Strip tags, entities, scripts, styles, comments, navigation, sidebars and footers."""
    text = as_column(html)
    for pattern in (
        _INVISIBLE_CONTENT_PATTERN,
        _BOILERPLATE_PATTERN,
        _TAG_OR_ENTITY_PATTERN,
    ):
        text = regexp_replace(text, pattern, " ")
    return text


def extract_declared_language(html: ColumnOrName) -> Column:
    """Return the language declared on ``html``, falling back to ``meta``, or null if absent."""
    tags = (
        regexp_extract(html, pattern, 1) for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return coalesce(*map(primary_language, tags))


def primary_language(tag: Column) -> Column:
    """Return the lower-cased primary subtag of a tag such as ``en-GB``, or null if malformed."""
    code = regexp_extract(tag.cast("string"), r"^\s*([a-zA-Z]{2,3})(?![a-zA-Z0-9])", 1)
    return nullif(lower(code), lit(""))
