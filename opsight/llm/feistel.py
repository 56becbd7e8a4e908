"""A keyed permutation of mixed-radix numbers, implemented as a single column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from opsight.llm.columns import let

PASSES = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply an alternating Feistel network to an array of digits, each less than its radix.

    The two halves are the digits at even and odd indices. Each round shifts one half by offsets
    derived from the SHA-256 of the key and the other half, so the rounds can be inverted in
    reverse order. Every digit stays below its radix, and the mapping is bijective.
    """
    sign = -1 if inverse else 1
    rounds = lit(list(range(PASSES))[::sign])

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        message = concat_ws(
            ":", key, round_index, size(state), other_half.cast("array<string>")
        )

        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            shift = pmod(xxhash64(digest, index), radices[index])
            shifted_digit = pmod(digit + sign * shift, radices[index]).cast("int")
            return when(index % 2 == round_index % 2, shifted_digit).otherwise(digit)

        return let(
            sha2(message, 256),
            lambda digest: transform(
                state, lambda digit, index: shift_digit(digest, digit, index)
            ),
        )

    return aggregate(rounds, digits.cast("array<int>"), apply_round)
