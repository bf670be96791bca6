"""Text rules: scopes, subjects, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scope id: 1 to 128 of letters, digits, '.', '_' and '-'.
SCOPE_ID = r"[A-Za-z0-9._-]{1,128}"
# A UUID: 8-4-4-4-12 hex digits, any version, either case.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
UUID_ANYWHERE = r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"

ERASED_SUBJECT = "erased:user"
USER_PREFIX = "user:"


def js_trim(c: Column) -> Column:
    """Trim white space at both ends, including tabs and line breaks."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_well_formed_scope(c: Column) -> Column:
    """The scope parser's rule: after trimming, ``platform`` or
    ``title:``/``community:`` followed by a scope id."""
    t = js_trim(c)
    return F.coalesce(
        (t == "platform") | t.rlike(rf"^(title|community):{SCOPE_ID}\z"), F.lit(False))


def scope_fits_kind(c: Column, scope_kind: Column) -> Column:
    """True when trimmed ``c`` is ``<scope_kind>:`` followed by a scope id."""
    t = js_trim(c)
    return F.coalesce(
        F.startswith(t, F.concat(scope_kind, F.lit(":")))
        & F.substring_index(t, ":", -1).rlike(rf"^{SCOPE_ID}\z")
        & (F.size(F.split(t, ":")) == 2),
        F.lit(False),
    )


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def user_subject(user_id: Column) -> Column:
    return F.concat(F.lit(USER_PREFIX), user_id)
