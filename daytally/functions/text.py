"""String helpers that reproduce the text rules of the digest and message jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and the regex class \s treat as white
# space: tab, LF, VT, FF, CR, the four information separators U+001C..U+001F,
# space, NEL, NBSP, OGHAM SPACE MARK, U+2000..U+200A, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

_STRIP_RE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip()``.

    Spark's ``trim`` removes only spaces, so the digest texts need this wider rule.
    """
    return F.regexp_replace(col_(c), _STRIP_RE, "")


def empty_to_null(c: Column | str) -> Column:
    """NULL for an empty string, so ``coalesce`` behaves like Python's ``or``."""
    return F.nullif(col_(c), F.lit(""))


def first_nonempty(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor empty (Python ``a or b or c``)."""
    return F.coalesce(*[empty_to_null(c) for c in cols])


def capitalize(c: Column | str) -> Column:
    """First character upper case and the rest lower case (Python ``str.capitalize``).

    ``initcap`` would capitalise every word, which is not wanted for labels.
    """
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def truncate_chars(c: Column | str, max_len: int, ellipsis: str = "…") -> Column:
    """Keep texts of at most ``max_len`` code points; longer ones become the
    first ``max_len - 1`` code points followed by ``ellipsis``."""
    c = col_(c)
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, max_len - 1), F.lit(ellipsis))).otherwise(c)


def markdown_link(title: Column | str, url: Column | str) -> Column:
    """``- [title](url)`` without escaping, the bullet format of every link list."""
    return F.concat(F.lit("- ["), col_(title), F.lit("]("), col_(url), F.lit(")"))
