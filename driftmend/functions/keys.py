"""Hashes that stand for several columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_fields(columns: Sequence[str], separator: str = "") -> Column:
    """Concatenate the columns as strings, treating null as an empty string."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.concat_ws(separator, *fields)


def surrogate_key(
    columns: Sequence[str], separator: str = "", rehex: bool = True
) -> Column:
    """Return the MD5 hash of the concatenated columns.

    The digest has 32 hex characters; ``rehex`` hex-encodes it again, giving 64.
    Without a separator, different values can collide, such as (1, 23) and (12, 3).
    """
    digest = F.md5(concat_fields(columns, separator))
    return F.hex(digest) if rehex else digest


def fingerprint(columns: Sequence[str | Column]) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, distinguishes (null, 5) from (5, null)."""
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])
