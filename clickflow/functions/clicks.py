"""Column expressions for raw access lines.

An access line is ``ip TAB time TAB "METHOD path PROTOCOL" TAB status TAB
referer`` with any further fields ignored. These expressions pull the fields
apart without ever failing: a line that cannot be read gets a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import log_split, strip_controls

# Reasons a line is rejected, in the order they are tested; a line carries the
# first that applies.
TOO_FEW_FIELDS = "too_few_fields"
BAD_REQUEST = "bad_request"
BAD_COURSE_ID = "bad_course_id"
BAD_TIME = "bad_time"
BAD_STATUS = "bad_status"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_REQUEST, BAD_COURSE_ID, BAD_TIME, BAD_STATUS)

# Course pages live under this path prefix; '/classic/..' matches it too.
COURSE_PATH_PREFIX = "/class"

_SIGNED_INT = "^[+-]?[0-9]+\\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(value) -> Column:
    """TAB-separated fields of a line, trailing empty fields dropped."""
    return log_split(value, "\t")


def request_path(request) -> Column:
    """2nd single-space token of the request field, NULL if missing."""
    return F.get(log_split(request, " "), 1)


def strict_int(text) -> Column:
    """Text as a 32-bit signed integer (sign and leading zeros allowed), else NULL.

    Spark's cast would also accept surrounding spaces; those are rejected here.
    """
    t = _as_col(text)
    return F.when(t.rlike(_SIGNED_INT), t.try_cast("int"))


def is_course_path(path) -> Column:
    return _as_col(path).startswith(COURSE_PATH_PREFIX)


def course_id_of_path(path) -> Column:
    """Course id of a request path: 0 for non-course pages, NULL if unreadable.

    For a course page, take the 3rd '/'-separated part and the text before its
    last '.'; it must be a 32-bit integer, so '/class/007.html' is 7 and
    '/class/5.html?x=1' is 5.
    """
    p = _as_col(path)
    part = F.get(F.split(p, "/", -1), 2)
    after_last_dot = F.substring_index(part, ".", -1)
    stem = F.when(part.contains("."),
                  F.substr(part, F.lit(1), F.length(part) - F.length(after_last_dot) - 1))
    return F.when(p.isNull(), F.lit(None).cast("int")) \
        .when(is_course_path(p), strict_int(stem)) \
        .otherwise(F.lit(0))


def referer_host_segment(referer) -> Column:
    """Referring site as the counters key it.

    Collapse each '//' to '/', split on '/', drop trailing empty parts, and take
    the 2nd part when there are more than two; otherwise ''. Case, port and
    user info are kept, so 'http://u@A.example:8080/x' gives 'u@A.example:8080'.
    """
    parts = log_split(F.replace(_as_col(referer), F.lit("//"), F.lit("/")), "/")
    return F.when(_as_col(referer).isNull(), F.lit(None).cast("string")) \
        .when(F.size(parts) > 2, F.get(parts, 1)).otherwise(F.lit(""))


def referer_host_url(referer) -> Column:
    """Lower-case host name of a referer that is a URL, '' otherwise.

    The referer must start with a scheme and '://'. The authority runs to the
    first '/', '?', '#' or the end; user info up to the last '@' and any port
    are dropped.
    """
    r = _as_col(referer)
    authority = F.regexp_extract(r, "^[A-Za-z0-9+.\\-]+://([^/?#]*)", 1)
    host = F.substring_index(F.regexp_replace(authority, "^.*@", ""), ":", 1)
    return F.when(r.isNull(), F.lit(None).cast("string")) \
        .when(r.rlike("^[A-Za-z0-9+.\\-]+://"), F.lower(host)).otherwise(F.lit(""))


def search_phrase(referer) -> Column:
    """What a visitor searched for, from the referer's query string; NULL if it has no search parameter.

    The first parameter named query, wd, q or word counts. '+' and %XX escapes
    are decoded as UTF-8, a '%' that starts no escape stays, and control
    characters and spaces are stripped at both ends.
    """
    parts = F.split(F.regexp_extract(_as_col(referer), "\\?([^#]*)", 1), "&")
    found = F.get(F.filter(parts, lambda part: part.rlike("^(query|wd|q|word)=")), 0)
    value = F.regexp_replace(found, "^[a-z]+=", "")
    return strip_controls(F.url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")))


def reject_reason(n_fields, path, course_id, event_time, status) -> Column:
    """First reason a line fails, in the order of ``REJECT_REASONS``; NULL if none."""
    return (
        F.when(F.coalesce(_as_col(n_fields), F.lit(0)) < 5, F.lit(TOO_FEW_FIELDS))
        .when(_as_col(path).isNull(), F.lit(BAD_REQUEST))
        .when(_as_col(course_id).isNull(), F.lit(BAD_COURSE_ID))
        .when(_as_col(event_time).isNull(), F.lit(BAD_TIME))
        .when(_as_col(status).isNull(), F.lit(BAD_STATUS))
    )
