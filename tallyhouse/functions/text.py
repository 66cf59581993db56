"""String expressions for name formatting, pattern matching and hierarchy paths.

Predicates never return null, do not trim, and are ASCII case-insensitive unless stated otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import as_column, is_true


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat(first, F.lit(" "), last)


def capitalised(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, including any subsequent words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def is_yes(flag: Column | str) -> Column:
    """Check whether a Y/N flag is set."""
    return is_true(as_column(flag).isin("Y", "y"))


def starts_with(text: Column | str, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``."""
    return _matches_regex(text, rf"(?i)\A{re.escape(prefix)}")


def ends_with(text: Column | str, suffix: str) -> Column:
    """Check whether ``text`` ends with ``suffix``."""
    return _matches_regex(text, rf"(?i){re.escape(suffix)}\z")


def contains(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``."""
    return _matches_regex(text, rf"(?i){re.escape(substring)}")


def has_code(codes: Column | str, prefix: str) -> Column:
    """Check whether a space-separated list has ``prefix``, alone or followed only by digits."""
    return _matches_regex(codes, rf"(?i)(?:\A| ){re.escape(prefix)}[0-9]*(?: |\z)")


def is_email_at_domain(email: Column | str, domain: str) -> Column:
    """Check whether ``email`` is a valid address at exactly ``domain`` (case-sensitive).

    The local part must start with a letter and contain only letters, digits or ``_.-``.
    """
    return _matches_regex(email, rf"\A[A-Za-z][A-Za-z0-9_.-]*@{re.escape(domain)}\z")


def _matches_regex(text: Column | str, pattern: str) -> Column:
    return is_true(as_column(text).rlike(pattern))


def parent_path(path: Column | str) -> Column:
    """Return the parent path, e.g. ``/1/`` for ``/1/3/``, or null for a root or malformed path."""
    path = as_column(path)
    last_segment_length = F.length(F.substring_index(path, "/", -2))
    return F.when(
        path.endswith("/") & (last_segment_length > 1),
        F.left(path, F.length(path) - last_segment_length),
    )
