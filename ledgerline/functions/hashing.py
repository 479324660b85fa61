"""Key and row hashes of the bronze layer.

Both hashes are Spark's ``xxhash64`` (seed 42) over the text form of each value, one
argument per column with no separator. NULL arguments are skipped, so ``('a', NULL)`` and
``(NULL, 'a')`` collide and an all-NULL key hashes to ``42``. The result is kept as signed
decimal text. Timestamps hash by their UTC text, so jobs pin the session zone to UTC.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_KEY_MARKER = "NA"

_QUOTED_NAME = re.compile(r"""(['"])(.*?)\1""", re.S)
_BLANK_LIST = re.compile(r"^\s*(\[\s*\])?\s*$")
_VALID_LIST = re.compile(
    r"""^\s*\[\s*(?:(?:'[^']*'|"[^"]*")\s*(?:,\s*(?:'[^']*'|"[^"]*")\s*)*)?\]\s*$"""
)


def parse_key_list(text: str | None) -> list[str]:
    """Names of a key list written as text, such as ``['acct_id', 'site_cd']``.

    NULL, blank and ``[]`` mean no keys. Any other text must be a bracketed list of
    quoted names; otherwise ``ValueError`` is raised.
    """
    if text is None or _BLANK_LIST.match(text):
        return []
    if not _VALID_LIST.match(text):
        raise ValueError(f"key list is not a bracketed list of quoted names: {text!r}")
    return [m.group(2) for m in _QUOTED_NAME.finditer(text)]


def resolve_keys(columns: Sequence[str], keys: Iterable[str]) -> list[str]:
    """Check that every key names a column, ignoring case; raise ``ValueError`` if not."""
    lowered = {c.lower() for c in columns}
    keys = list(keys)
    missing = sorted({k for k in keys if k.lower() not in lowered})
    if missing:
        raise ValueError(f"key columns not found: {missing}")
    return keys


def hash_text(columns: Sequence[str]) -> Column:
    """Signed decimal text of ``xxhash64`` over the text of each column, in the given order."""
    if not columns:
        return F.xxhash64(F.lit("")).cast("string")
    return F.xxhash64(*[F.col(c).cast("string") for c in columns]).cast("string")


def composite_hash(keys: Sequence[str]) -> Column:
    """``composite_hash``: key columns sorted by code point as spelled; ``NA`` with no keys."""
    if not keys:
        return F.lit(NO_KEY_MARKER)
    return hash_text(sorted(keys))


def payload_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Non-key columns sorted by code point; keys are matched ignoring case."""
    key_set = {k.lower() for k in keys}
    return sorted(c for c in columns if c.lower() not in key_set)


def row_hash(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """``row_hash``: all non-key columns in name order; the hash of ``''`` when none is left."""
    return hash_text(payload_columns(columns, keys))
