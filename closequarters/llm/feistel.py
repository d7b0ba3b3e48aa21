"""A keyed permutation of short sequences, implemented as a column expression.

Uses an alternating Feistel network with position-wise addition, as in FFX (Bellare, Rogaway and Spies,
2010). Each position has its own alphabet, so any format that is a Cartesian product of alphabets is permuted
exactly, without cycle walking.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10


def permuted(
    values: Column, alphabets: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an integer array, keeping each element within its position's alphabet.

    Each round shifts the elements at either the even or the odd positions by offsets derived from a SHA-256
    digest of the key and the remaining elements. The inverse runs the rounds in reverse and subtracts.
    """
    rounds = (
        F.sequence(F.lit(NUM_ROUNDS), F.lit(1))
        if inverse
        else F.sequence(F.lit(1), F.lit(NUM_ROUNDS))
    )

    def apply_round(digits: Column, round_number: Column) -> Column:
        def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
            radix = F.size(alphabets[position])
            offset = F.pmod(F.xxhash64(digest, position), radix).cast("int")
            shifted = F.pmod(digit - offset if inverse else digit + offset, radix)
            return F.when((position + round_number) % 2 == 0, shifted).otherwise(digit)

        unchanged_digits = F.filter(
            digits, lambda _, position: (position + round_number) % 2 == 1
        ).cast("array<string>")
        message = F.concat_ws(
            ",",
            key,
            round_number.cast("string"),
            F.size(digits).cast("string"),
            unchanged_digits,
        )
        return let(
            F.sha2(message, 256),
            lambda digest: F.transform(
                digits, lambda digit, position: shift_digit(digest, digit, position)
            ),
        )

    ranks = F.zip_with(
        alphabets,
        values,
        lambda alphabet, value: (F.array_position(alphabet, value) - 1).cast("int"),
    )
    return F.zip_with(
        alphabets,
        F.aggregate(rounds, ranks, apply_round),
        lambda alphabet, rank: alphabet[rank],
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once so that ``body`` can reference it repeatedly without recomputing it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
