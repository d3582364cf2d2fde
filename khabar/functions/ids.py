"""Replay-stable identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(*cols) -> Column:
    """A name-based (MD5, version 3 shaped) UUID of the given key columns.

    The key is encoded unambiguously (numbers first, free text last, joined
    by a separator that cannot occur inside the numbers), hashed with MD5 and
    laid out as 8-4-4-4-12 lower-case hex with the version and variant
    nibbles set.  Equal keys always give equal ids, on any run or cluster.
    """
    key = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("")) if isinstance(c, str) else c
                             for c in cols])
    h = F.md5(F.encode(key, "UTF-8"))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def message_uuid(source="source", partition="partition", offset="offset") -> Column:
    """Id of a broker record: a function of (channel, partition, offset) only."""
    return uuid_from_key(F.col(partition), F.col(offset), F.col(source))
