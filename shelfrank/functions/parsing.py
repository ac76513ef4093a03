"""Column expressions that validate and parse raw text values.

Raw feeds deliver every value as text.  These helpers turn text into typed
values without ever raising (ANSI mode stays on): a value that does not follow
the rule becomes null, so callers can drop or quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id: optional sign followed by digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number, optionally with an exponent: 4, -1, 4.5, .5, 5., 1e3.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_TYPES = {32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, bits: int = 32) -> Column:
    """Trimmed text as an integer of ``bits`` bits, or null.

    ``'007'`` gives 7; ``'12.0'``, ``'1e3'``, ``''``, null and values outside
    the signed range give null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(_INT_TYPES[bits]))


def parse_finite_float(c: Column | str) -> Column:
    """Trimmed text as a finite 32-bit float, or null (NaN, Infinity, '4,5')."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))
    return F.when(is_finite(value), value)


def is_finite(c: Column | str) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
