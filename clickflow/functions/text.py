"""Text splitting and decoding with the log format's own rules.

The jobs split lines the way the original log tools did: on a literal
separator, keeping leading and inner empty tokens but dropping trailing ones.
An empty string is one empty token; a string made only of separators has no
tokens at all. Spark's ``split`` keeps trailing empties, so the trailing run
of separators is trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions; a single-character
# separator among them is escaped with a backslash.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _literal_pattern(sep: str) -> str:
    """A Java regex matching ``sep`` literally.

    One ordinary character (or one escaped metacharacter) keeps the JVM's
    fast non-regex split path.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_split(col, sep: str = " ") -> Column:
    """Split on a literal separator, dropping trailing empty tokens.

    ``""`` gives ``[""]``, ``" "`` gives ``[]``, ``"a b "`` gives
    ``["a", "b"]``, ``" a"`` gives ``["", "a"]``. NULL stays NULL.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    c = _as_col(col)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, "(?:" + _literal_pattern(sep) + ")+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _literal_pattern(sep), -1))
    )


def decode_utf8(col) -> Column:
    """Bytes to text as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(_as_col(col).cast("string"))


def strip_controls(col) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends.

    Spark's ``trim`` removes only spaces, so tabs, CR, LF, NUL and vertical
    tabs would survive it.
    """
    return F.regexp_replace(_as_col(col), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
