"""Scalar column helpers used by the jobs, all built-in (JVM-side) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ----------------------------------------------------------------- strings

def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator (not a pattern)."""
    import re

    return F.split(_c(c), re.escape(sep))


def upper_or_null(c: str | Column) -> Column:
    """Upper-case; null stays null."""
    return F.upper(_c(c))


def equals_null_safe(a: str | Column, b: str | Column) -> Column:
    """True when both are equal or both are null."""
    return _c(a).eqNullSafe(_c(b))


def joined(*cols: str | Column, sep: str = "_") -> Column:
    """Concatenate with a separator, skipping nulls."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


# ------------------------------------------------------------------- time

def day_text(et: str | Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in the session time zone."""
    return F.date_format(_c(et), "yyyy-MM-dd")


def second_text(et: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in the session time zone."""
    return F.date_format(_c(et), "yyyy-MM-dd HH:mm:ss")


def plus_seconds(et: str | Column, seconds: int) -> Column:
    """A timestamp moved by a whole number of seconds."""
    return _c(et) + F.make_interval(secs=F.lit(seconds))


# ------------------------------------------------------------------- math

def square(c: str | Column) -> Column:
    return _c(c).cast("long") * _c(c).cast("long")


def ratio(a: str | Column, b: str | Column) -> Column:
    """Floating-point division; null when the divisor is zero or null."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


# ------------------------------------------------------------------- json

def row_json(*cols: str | Column) -> Column:
    """The columns as one JSON object (null fields left out)."""
    return F.to_json(F.struct(*[_c(c) for c in cols]))


def json_field(c: str | Column, path: str) -> Column:
    """A field of a JSON text by JSON path, as text; null when absent."""
    return F.get_json_object(_c(c), path)


def utf8_bytes(c: str | Column) -> Column:
    return F.encode(_c(c), "UTF-8")


# ------------------------------------------------------------ collections

def top_values(c: str | Column, k: int) -> Column:
    """The ``k`` greatest values of an array, largest first."""
    return F.slice(F.sort_array(_c(c), asc=False), 1, k)


def element_or_null(c: str | Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, null when out of range."""
    return F.get(_c(c), i)


def has_key(m: str | Column, key) -> Column:
    """Whether a map has ``key``."""
    return F.map_contains_key(_c(m), key)
