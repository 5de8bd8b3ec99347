"""Selection-pattern matching as Spark column expressions.

A pattern matches a whole name, ignoring letter case.  ``%`` stands for any
run of characters (including none); every other character, ``_`` and
backslash included, is literal and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions; escaped in patterns.
_REGEX_SPECIALS = r"([\\^$.|?*+()\[\]{}])"


def pattern_regex(pattern: Column) -> Column:
    """Anchored, dot-all Java regex for a lower-cased selection pattern."""
    escaped = F.regexp_replace(F.lower(pattern), _REGEX_SPECIALS, r"\\$1")
    body = F.regexp_replace(escaped, "%", ".*")
    return F.concat(F.lit("(?s)^"), body, F.lit(r"\z"))


def matches(name: Column, pattern: Column) -> Column:
    """True when ``name`` matches ``pattern`` over the whole string, any case."""
    return F.regexp(F.lower(name), pattern_regex(pattern))


def literal_prefix(pattern: Column) -> Column:
    """The lower-cased text before the first ``%`` (the whole pattern if none)."""
    return F.regexp_extract(F.lower(pattern), r"^([^%]*)", 1)


def literal_suffix(pattern: Column) -> Column:
    """The lower-cased text after the last ``%`` (the whole pattern if none)."""
    return F.regexp_extract(F.lower(pattern), r"([^%]*)$", 1)


def python_match(name: str, pattern: str) -> bool:
    """Plain-Python form of the same rule, for checks on small inputs."""
    import re

    body = "".join(".*" if ch == "%" else re.escape(ch) for ch in pattern.lower())
    return re.fullmatch(body, name.lower(), flags=re.S) is not None
