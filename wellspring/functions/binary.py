"""Little-endian unsigned integers read out of ``BINARY`` columns.

Values are assembled from single bytes with arithmetic, so they stay inside
whole-stage code generation and never reach Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _byte(blob: Column, offset: int) -> Column:
    """Unsigned byte at a 0-based offset; null past the end."""
    piece = F.substring(blob, offset + 1, 1)
    return F.when(F.length(piece) == 1, F.conv(F.hex(piece), 16, 10).cast("long"))


def uint_le(blob, offset: int, width: int) -> Column:
    """Unsigned little-endian integer of ``width`` bytes at ``offset``; null when
    the blob is too short."""
    blob = F.col(blob) if isinstance(blob, str) else blob
    total = None
    for i in range(width):
        part = _byte(blob, offset + i) * F.lit(1 << (8 * i))
        total = part if total is None else total + part
    return total


def uint_le_at(blob, offset: Column, width: int) -> Column:
    """As :func:`uint_le`, with a computed 0-based offset column."""
    blob = F.col(blob) if isinstance(blob, str) else blob
    total = None
    for i in range(width):
        piece = F.substring(blob, offset + F.lit(i + 1), F.lit(1))
        part = F.when(F.length(piece) == 1, F.conv(F.hex(piece), 16, 10).cast("long")) * F.lit(1 << (8 * i))
        total = part if total is None else total + part
    return total
