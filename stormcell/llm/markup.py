"""Column expressions that extract a web page's visible text, declared language and host."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, regexp_replace

_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w{1,10};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, comments, navigation elements, tags and entities from HTML."""
    return regexp_replace(
        regexp_replace(html, _NON_CONTENT_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column | str) -> Column:
    """Return the ``html`` tag's language code, falling back to the content-language ``meta`` tag, then to null."""
    return coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def extract_host(url: Column | str) -> Column:
    """Return a URL's host without user info, port or trailing dot, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1
    )
    return nullif(host, lit(""))
