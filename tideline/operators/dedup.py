"""Redelivery handling.

Logs are delivered at least once: a row may come twice with the same
arrival number, as an exact copy. Such copies are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per arrival number; rows sharing ``seq`` are exact copies.

    Because copies are equal in every column, a ``distinct`` over the
    selected columns (which include ``seq``) removes exactly the copies. It
    plans as a hash aggregate with partial de-duplication before the
    shuffle; ``dropDuplicates([seq])`` would need ``first()`` over the other
    columns, which falls back to a sort-based aggregate for strings.
    """
    if seq not in df.columns:
        raise ValueError(f"column {seq!r} is needed to drop copies")
    return df.distinct()


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one arbitrary row per key, for inputs whose repeats may differ in other columns."""
    return df.dropDuplicates(keys)
