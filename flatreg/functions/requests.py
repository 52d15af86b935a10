"""Migration requests: optional comma-separated value lists and the request rules.

A request carries two optional lists, ``city_names`` and ``district_names``.
``None`` turns a list off; any string splits on commas into exact values:
case, white space and Unicode as given, no trimming, ``""`` is one empty value
and repeats add nothing. Values reach Spark as literals, so an ``IN`` filter on
them is pushed down to the scan and prunes partitions of a keyed store.

The request rules (save mode, document cap, byte cap) are written twice: as
Python for a single request, and as Column expressions so that a whole table
of requests is validated inside Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Save modes a request may name, compared ignoring case; a null mode means overwrite.
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
DEFAULT_MODE = "overwrite"
DEFAULT_BATCH_ENTRIES = 1000
DEFAULT_BATCH_BYTES = "1mb"

# Byte cap: digits, not all zero, one optional space, a unit b/kb/mb/gb; case and
# surrounding ASCII white space ignored. Sizes beyond a long count as the largest long.
_BYTES_RE = re.compile(r"^\s*([0-9]*[1-9][0-9]*) ?(b|kb|mb|gb)\s*\Z", re.IGNORECASE | re.ASCII)
_BYTES_JAVA_RE = r"(?i)^\s*[0-9]*[1-9][0-9]* ?(b|kb|mb|gb)\s*\z"
_MOST_BYTES = 2**63 - 1
_UNIT = {"b": 1, "kb": 1024, "mb": 1024**2, "gb": 1024**3}


def split_values(text: str | Iterable[str] | None) -> list[str] | None:
    """Split a comma-separated list exactly; ``None`` stays ``None`` (no filter)."""
    if text is None:
        return None
    values = text.split(",") if isinstance(text, str) else list(text)
    return list(dict.fromkeys(values))


def parse_bytes(text: str | None) -> int:
    """Bytes of a cap such as ``'1mb'`` or ``'512 KB'``; ``None`` gives the default."""
    if text is None:
        text = DEFAULT_BATCH_BYTES
    m = _BYTES_RE.match(text)
    if not m:
        raise ValueError(f"not a byte size: {text!r}")
    digits = m.group(1).lstrip("0")
    return min(int(digits[:20]) * _UNIT[m.group(2).lower()], _MOST_BYTES)


def check_request(write_mode: str | None, batch_entries: int | None, batch_bytes: str | None) -> str:
    """Validate a request's sink settings and return its save mode in lower case."""
    mode = DEFAULT_MODE if write_mode is None else write_mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {write_mode!r}")
    if batch_entries is not None and batch_entries < 1:
        raise ValueError(f"batch_entries must be at least 1: {batch_entries!r}")
    parse_bytes(batch_bytes)
    return mode


def valid_request_col(
    write_mode: str = "write_mode",
    batch_entries: str = "batch_entries",
    batch_bytes: str = "batch_bytes",
) -> Column:
    """Boolean column: the request's mode, document cap and byte cap pass the rules."""
    mode_ok = F.col(write_mode).isNull() | F.lower(F.col(write_mode)).isin(*SAVE_MODES)
    entries_ok = F.col(batch_entries).isNull() | (F.col(batch_entries) >= 1)
    bytes_ok = F.col(batch_bytes).isNull() | F.col(batch_bytes).rlike(_BYTES_JAVA_RE)
    return F.coalesce(mode_ok & entries_ok & bytes_ok, F.lit(False))


def bytes_col(batch_bytes: str = "batch_bytes") -> Column:
    """Byte cap of a valid request as a number; the default cap when null."""
    text = F.lower(F.coalesce(F.col(batch_bytes), F.lit(DEFAULT_BATCH_BYTES)))
    digits = F.substring(F.regexp_extract(text, r"^\s*0*([0-9]+)", 1), 1, 20).cast("decimal(20,0)")
    unit = F.regexp_extract(text, r"(b|kb|mb|gb)\s*$", 1)
    scale = F.when(unit == "kb", F.lit(1024)).when(unit == "mb", F.lit(1024**2)).when(
        unit == "gb", F.lit(1024**3)
    ).otherwise(F.lit(1))
    return F.least(digits * scale.cast("decimal(10,0)"), F.lit(_MOST_BYTES).cast("decimal(31,0)")).cast("long")


def entries_col(batch_entries: str = "batch_entries") -> Column:
    """Document cap of a request; the default cap when null."""
    return F.coalesce(F.col(batch_entries), F.lit(DEFAULT_BATCH_ENTRIES))


def mode_col(write_mode: str = "write_mode") -> Column:
    """Lower-case save mode, overwrite when null."""
    return F.coalesce(F.lower(F.col(write_mode)), F.lit(DEFAULT_MODE))


def list_filter(column: str, values: list[str] | None) -> Column | None:
    """``column IN (values)`` or ``None`` when the list is off."""
    if values is None:
        return None
    return F.col(column).isin(*values)


def place_filter(
    city_names: str | Iterable[str] | None,
    district_names: str | Iterable[str] | None,
    city_col: str = "city",
    district_col: str = "district",
) -> Column | None:
    """Conjunction of the two optional list filters; ``None`` when both are off.

    A row with a null city or district matches no list that is on (the
    predicate is null there, and a filter drops it). The plain ``IN``
    conjunction is what Parquet and JDBC scans accept as pushed filters.
    """
    preds = [
        p
        for p in (
            list_filter(city_col, split_values(city_names)),
            list_filter(district_col, split_values(district_names)),
        )
        if p is not None
    ]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
