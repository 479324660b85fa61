"""Text expressions: environment prefixes, key lists, identifiers and error signatures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Environment prefixes rewritten when specs move between environments.
ENV_PREFIXES = ("dev", "stg", "prd")

# A key list written as text: a bracketed list of single- or double-quoted names.
KEY_LIST_PATTERN = (
    r"""^\s*\[\s*(?:(?:'[^']*'|"[^"]*")\s*(?:,\s*(?:'[^']*'|"[^"]*")\s*)*)?\]\s*$"""
)
_QUOTED_ITEM = r"""(['"])(.*?)\1"""
_BLANK = r"^\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


def env_prefix_pattern(prefixes: Sequence[str] = ENV_PREFIXES) -> str:
    """Regex for a prefix that starts a word: not preceded by a letter, digit or underscore."""
    return r"(?<![A-Za-z0-9_])(?:" + "|".join(prefixes) + r")_"


def rewrite_env_prefix(col: Column, env: str, prefixes: Sequence[str] = ENV_PREFIXES) -> Column:
    """Replace every ``dev_``, ``stg_`` or ``prd_`` that starts a word with ``<env>_``.

    Case-sensitive; NULL stays NULL and all other text is untouched.
    """
    return F.regexp_replace(col, env_prefix_pattern(prefixes), f"{env}_")


def is_blank(col: Column) -> Column:
    """True for NULL or text made only of white space."""
    return col.isNull() | col.rlike(_BLANK)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def key_list(col: Column) -> Column:
    """Parse key-list text into an array of names.

    A bracketed list of quoted names gives the names in written order and spelling;
    NULL, blank or ``[]`` give an empty array; any other text gives NULL.
    """
    return (
        F.when(is_blank(col), F.array().cast("array<string>"))
        .when(col.rlike(KEY_LIST_PATTERN), F.regexp_extract_all(col, F.lit(_QUOTED_ITEM), 2))
        .otherwise(F.lit(None).cast("array<string>"))
    )


def is_key_list(col: Column) -> Column:
    """True when the text is NULL, blank or a well-formed bracketed key list."""
    return is_blank(col) | col.rlike(KEY_LIST_PATTERN)


def int_text(col: Column) -> Column:
    """Integer written as text, ignoring surrounding white space and leading zeros."""
    return strip_space(col).cast("int")


def is_null_word(col: Column) -> Column:
    """True for NULL, blank, or the word ``null`` in any case with surrounding white space."""
    return col.isNull() | (F.lower(strip_space(col)).isin("", "null"))


def error_signature(message: Column) -> Column:
    """First line of a message with digit runs replaced by ``#``, white space trimmed."""
    first_line = F.substring_index(message, "\n", 1)
    return strip_space(F.regexp_replace(first_line, "[0-9]+", "#"))


def norm_upper(col: Column) -> Column:
    """Trimmed, upper-cased text."""
    return F.upper(strip_space(col))
