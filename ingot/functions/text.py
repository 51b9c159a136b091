"""Text rules as column expressions.

Trimming removes the space character only (tabs, carriage returns and inner spaces stay),
and a NULL input never counts as "differing" from its trimmed form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ingot.functions.codes import UNKNOWN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Value without spaces at either end."""
    return F.trim(col(c))


def has_end_spaces(c: str | Column) -> Column:
    """True when the value has a leading or trailing space; NULL for NULL input."""
    return col(c) != F.trim(col(c))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label after trimming and upper-casing; anything else is ``default``."""
    key = F.upper(F.trim(col(c)))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_synonyms(
    c: str | Column, groups: Mapping[str, Sequence[str]], default: str = UNKNOWN
) -> Column:
    """Map several spellings to one label, ignoring case and end spaces."""
    key = F.upper(F.trim(col(c)))
    expr = None
    for label, spellings in groups.items():
        cond = key.isin([s.upper() for s in spellings])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def normalize_passthrough(
    c: str | Column, groups: Mapping[str, Sequence[str]], blank: str = UNKNOWN
) -> Column:
    """Map known codes to names, blank or NULL to ``blank``, and pass anything else trimmed."""
    value = F.trim(col(c))
    key = F.upper(value)
    expr = None
    for label, spellings in groups.items():
        cond = key.isin([s.upper() for s in spellings])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(value.isNull() | (value == ""), F.lit(blank))
    return expr.otherwise(value)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove a leading ``prefix`` (compared ignoring case); other values are unchanged."""
    value = col(c)
    head = F.upper(F.substring(value, 1, len(prefix)))
    rest = F.substr(value, F.lit(len(prefix) + 1))
    return F.when(head == F.lit(prefix.upper()), rest).otherwise(value)


def remove_all(c: str | Column, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def fingerprint(c: str | Column) -> Column:
    """Upper-cased value with every character that is not an ASCII letter or digit removed."""
    return F.regexp_replace(F.upper(col(c)), r"[^A-Z0-9]", "")


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed value is digits, optionally followed by a point and digits."""
    return F.trim(col(c)).rlike(r"^[0-9]+(\.[0-9]+)?\z")


def canonicalize(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered (prefix, name) rules: each rewrites values starting with its prefix.

    A later rule sees the result of earlier ones.  Prefixes are compared case-sensitively.
    """
    value = col(c)
    for prefix, name in rules:
        value = F.when(value.startswith(F.lit(prefix)), F.lit(name)).otherwise(value)
    return value



def key_prefix_id(c: str | Column, length: int = 5, separator: str = "-", replacement: str = "_") -> Column:
    """Leading ``length`` characters of a composite key with ``separator`` turned into ``replacement``."""
    return F.replace(F.substring(col(c), 1, length), F.lit(separator), F.lit(replacement))


def key_suffix(c: str | Column, start: int = 7) -> Column:
    """A composite key from character ``start`` to the end (empty when shorter)."""
    return F.substr(col(c), F.lit(start))
