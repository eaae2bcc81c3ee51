"""Deterministic pseudorandom values derived from each row, so task retries and reruns give the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_HEX_DIGITS = 15
_ALPHABET_SIZE = 26

HASH_UPPER_BOUND = 16**_HEX_DIGITS
"""Hash values are uniformly distributed over ``[0, HASH_UPPER_BOUND)``."""


def seeded_hash(seed: int, *key_cols: str) -> Column:
    """Return the first 15 hex digits of the MD5 of ``<seed>:<key>:...`` as a bigint.

    MD5 is used so that other tools can reproduce the value, not for security.
    """
    hash_input = F.concat_ws(
        ":", F.lit(str(seed)), *(F.col(name).cast("string") for name in key_cols)
    )
    return F.conv(F.substring(F.md5(hash_input), 1, _HEX_DIGITS), 16, 10).cast("bigint")


def hash_to_letters(hash_col: str, length: int) -> Column:
    """Encode the ``length`` least significant base-26 digits of ``hash_col`` as the letters a to z."""
    digits = (
        f"char(ascii('a') + {hash_col} div {_ALPHABET_SIZE**i} % {_ALPHABET_SIZE})"
        for i in range(length)
    )
    return F.expr(f"concat({', '.join(digits)})")
