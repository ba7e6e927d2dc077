"""Deterministic pseudorandom values.

Each value is derived from a hash of the seed, a salt and the row key. Unlike ``rand()``, it does not depend on
partitioning or row order, so task retries and job reruns produce the same values.
"""

import string
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    date_add,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Generate 64 pseudorandom bits per key. Different salts give independent values."""
    return xxhash64(lit(f"{seed}/{salt}"), *key_cols)


def random_int(bits: Column, min_value: int, max_value: int) -> Column:
    """Generate a uniformly distributed integer between ``min_value`` and ``max_value``, inclusive."""
    return pmod(bits, lit(max_value - min_value + 1)) + min_value


def random_date(bits: Column, start: date, end: date) -> Column:
    """Generate a uniformly distributed date between ``start`` and ``end``, inclusive."""
    return date_add(
        lit(start.isoformat()).cast("date"),
        random_int(bits, 0, (end - start).days).cast("int"),
    )


def random_string(bits: Column, alphabet: str, length: int) -> Column:
    """Generate a string of characters sampled independently and uniformly from ``alphabet``."""

    def random_char(index: Column) -> Column:
        return substring(
            lit(alphabet),
            random_int(xxhash64(bits, index), 1, len(alphabet)).cast("int"),
            1,
        )

    return array_join(transform(sequence(lit(1), lit(length)), random_char), "")


def random_address(seed: int, *key_cols: Column | str) -> Column:
    """Generate a synthetic address: five uppercase letters or digits, a space and ten letters."""
    return concat_ws(
        " ",
        random_string(
            random_bits(seed, "address code", *key_cols),
            string.ascii_uppercase + string.digits,
            5,
        ),
        random_string(
            random_bits(seed, "address street", *key_cols), string.ascii_letters, 10
        ),
    )
