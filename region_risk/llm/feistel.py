"""A keyed, format-preserving permutation implemented entirely with column expressions.

A value is a list of symbols, each a digit below its own radix. The symbols at even and odd
positions form the two halves of a Feistel network: each round shifts one half, digit by digit, by a
keyed hash of the other. Every round is invertible, so distinct values of one format never collide.

This follows the alternating FFX construction with SHA-256 as its round function. It is not the
certified FF1 mode, and short values can be enumerated by anyone who holds the key.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_ROUNDS = 10
# The first and last character of each character class. Characters are permuted within their class.
_CHARACTER_CLASSES = ["09", "AZ", "az"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation derived from a secret ``key``. Set ``inverse`` to decrypt.

    Each ``tweak`` selects an independent permutation, so one type of value reveals nothing about
    another. A digest of the key appears in query plans, which must be protected like the key.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the key must not be empty")

    def numbers(
        self, digits: Column, radixes: Column | Sequence[int], tweak: Column
    ) -> Column:
        """Permute an array of non-negative integers, keeping each below its radix."""
        key_digest = lit(hashlib.sha256(self.key.encode()).hexdigest())
        sign, rounds = (
            (-1, range(_ROUNDS)[::-1]) if self.inverse else (1, range(_ROUNDS))
        )

        def apply_round(symbols: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                symbols["digit"], lambda _, i: i % 2 != round_index % 2
            )
            inputs = [
                key_digest,
                tweak,
                round_index,
                size(symbols),
                fixed_half.cast("array<string>"),
            ]

            def shift_symbol(seed: Column, symbol: Column, position: Column) -> Column:
                digest = sha2(concat_ws("|", seed, position), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
                digit = pmod(symbol["digit"] + sign * shift, symbol["radix"])
                shifted = symbol.withField("digit", digit)
                return when(position % 2 == round_index % 2, shifted).otherwise(symbol)

            return let(
                sha2(concat_ws("|", *inputs), 256),
                lambda seed: transform(
                    symbols, lambda symbol, i: shift_symbol(seed, symbol, i)
                ),
            )

        symbols = zip_with(
            digits.cast("array<bigint>"),
            radixes if isinstance(radixes, Column) else lit(list(radixes)),
            lambda digit, radix: struct(digit.alias("digit"), radix.alias("radix")),
        )
        return aggregate(lit(list(rounds)), symbols, apply_round)["digit"]

    def characters(self, value: Column, tweak: Column) -> Column:
        """Permute ASCII digits and letters within their class, preserving all other characters."""

        def map_char_class(char: Column, func: Callable[[int, int], int]) -> Column:
            return coalesce(
                *(
                    when(char.between(first, last), func(ord(first), ord(last)))
                    for first, last in _CHARACTER_CLASSES
                )
            )

        def get_offset(char: Column) -> Column:
            return map_char_class(char, lambda first, last: first)

        def get_radix(char: Column) -> Column:
            return coalesce(
                map_char_class(char, lambda first, last: last - first + 1), lit(1)
            )

        def permute_chars(chars: Column) -> Column:
            digits = transform(
                chars, lambda c: coalesce(F.ascii(c) - get_offset(c), lit(0))
            )
            permuted = self.numbers(digits, transform(chars, get_radix), tweak)
            return zip_with(
                chars, permuted, lambda c, n: coalesce(F.char(get_offset(c) + n), c)
            )

        return array_join(let(split(value, ""), permute_chars), "")
