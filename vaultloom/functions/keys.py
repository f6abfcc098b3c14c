"""Hash keys: surrogate keys derived only from the business key.

Keys are computed rather than looked up, so hubs, links and satellites can be built without
joining to one another.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex, xxhash64


def compact_key(*columns: str) -> Column:
    """Return a 64-bit hash key of non-null columns. Column order matters.

    On a single bigint, xxHash64 is a permutation, so such hub keys never collide. Composite keys
    collide with a probability of about n^2 / 2^65 for n keys: one in 3,700 at 100 million.
    """
    return xxhash64(*columns)


def portable_key(*columns: str) -> Column:
    """Return a 128-bit hash key as lowercase hex, reproducible in any system with MD5.

    Each value is encoded as `length:text`, or `-` if null, so that (1, 23) differs from (12, 3)
    and (1, null) from (null, 1).
    """
    string_exprs = [f"CAST(`{column}` AS STRING)" for column in columns]
    parts = [
        f"coalesce(concat(length({expr}), ':', {expr}), '-')" for expr in string_exprs
    ]
    return F.expr(f"md5(concat({', '.join(parts)}))")


def wide_key(*columns: str) -> Column:
    """Return the portable key as 16-byte binary, half the size of its hex string."""
    return unhex(portable_key(*columns))


def portable_key_as_bigint(column: str) -> Column:
    """Return the first 60 bits of a portable key, for systems that require integer keys."""
    return F.expr(f"CAST(conv(substr(`{column}`, 1, 15), 16, 10) AS BIGINT)")


def row_fingerprint(*columns: str) -> Column:
    """Return a null-safe 64-bit row hash. Plain `xxhash64` skips nulls, causing collisions."""
    parts = [f"`{column}` IS NULL, `{column}`" for column in columns]
    return F.expr(f"xxhash64({', '.join(parts)})")


@dataclass(frozen=True)
class KeyScheme:
    """The SQL type, hash function and bit width of a vault's hash keys.

    `for_integers` optionally overrides the scheme for hubs with integer business keys.
    """

    sql_type: str
    derive: Callable[..., Column]
    bits: int
    for_integers: KeyScheme | None = None

    def for_ids(self, sql_type: str) -> KeyScheme:
        """Return the scheme for a hub whose business key has type `sql_type`."""
        return (
            self.for_integers
            if self.for_integers and sql_type in ("int", "bigint")
            else self
        )

    def collision_risk(self, keys: int) -> float:
        """Estimate the probability of a hash collision among `keys` composite keys."""
        return -math.expm1(-keys * (keys - 1) / 2 ** (self.bits + 1))


COMPACT = KeyScheme("bigint", compact_key, bits=64)
PORTABLE = KeyScheme("string", portable_key, bits=128)

# Use 128 bits to make collisions negligible. A single integer needs only 64, as its hash is unique.
WIDE = KeyScheme("binary", wide_key, bits=128, for_integers=COMPACT)
