"""String and byte helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token(s: Column | str, sep: str, i: int) -> Column:
    """The ``i``-th (from 0) piece of ``s`` split on the literal ``sep``; NULL when missing.

    Repeated separators give empty pieces, as does a separator at either end.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(as_col(s), pattern), i)


def first_token(s: Column | str) -> Column:
    """Text before the first space, or all of ``s`` when it has none."""
    return F.substring_index(as_col(s), " ", 1)


def decode_utf8(b: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(as_col(b).cast("string"))


def compose_key(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate key parts with ``sep``; a NULL part makes the whole key NULL.

    ``concat_ws`` would skip NULL parts and yield a plausible but wrong key.
    """
    cols = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(as_col(p))
    return F.concat(*cols)


def describe_record(key_text: Column, value_text: Column, partition: Column, offset: Column) -> Column:
    """``Received message: (k, v) from p at offset o``, a NULL key printed as ``null``."""
    return F.concat(F.lit("Received message: ("), F.coalesce(key_text, F.lit("null")), F.lit(", "),
                    F.coalesce(value_text, F.lit("null")), F.lit(") from "), partition.cast("string"),
                    F.lit(" at offset "), offset.cast("string"))
