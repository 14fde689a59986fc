"""Bitmap prefilter that avoids shuffling rows that cannot match in a join."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap, which bounds the broadcast size.
_BITMAP_WORDS = 2**20


class PrefilterResult(NamedTuple):
    """Rows that may match (``likely``, with no false negatives) and rows that cannot (``rest``)."""

    likely: DataFrame
    rest: DataFrame


def bitmap_prefilter(
    rows: DataFrame, build_side: DataFrame, *join_keys: str
) -> PrefilterResult:
    """Split ``rows`` map-side using a hashed bitmap of the ``join_keys`` in ``build_side``.

    The bitmap saturates beyond some tens of millions of keys. The false positive rate then rises
    until the downstream join shuffles every row, as it would without the prefilter.
    """
    key_hash = xxhash64(
        *(col(key).cast(build_side.schema[key].dataType) for key in join_keys)
    )
    word_idx = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_idx = pmod(key_hash, 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bitmap = build_side.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_idx == col("_word"), "left")
    may_match = getbit("_bits", bit_idx).eqNullSafe(1)
    for key in join_keys:
        may_match &= col(key).isNotNull()
    return PrefilterResult(
        *(
            joined.filter(condition).select(rows.columns)
            for condition in (may_match, ~may_match)
        )
    )
