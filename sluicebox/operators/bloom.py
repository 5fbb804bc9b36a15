"""Bloom filter pruning to avoid shuffling rows that cannot match in a join or merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named
from sluicebox.storage import materialize

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 2**22
# Above this fraction of set bits, the filter prunes too few rows to justify a second scan.
SATURATION_THRESHOLD = 0.9


def split_by_keys(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may appear in ``keys_df`` and rows that cannot match.

    A size-bounded Bloom filter is applied during the scan. The first result contains every match
    plus false positives, so an exact check must follow. False positives grow with the number of
    keys, up to all of ``df``. Null is treated as a regular key value.
    """
    types = (df.select(named(key)).schema[0].dataType for key in keys)
    word, mask = _bloom_word_and_mask(
        [named(c).cast(t) for c, t in zip(keys_df.columns, types)]
    )
    bloom = materialize(
        keys_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("set_bits"))
    )
    (set_bits,) = bloom.agg(F.sum(F.bit_count("set_bits"))).first()
    if (set_bits or 0) > SATURATION_THRESHOLD * 64 * FILTER_WORDS:
        return df, df.filter(F.lit(False))

    word, mask = _bloom_word_and_mask(list(map(named, keys)))
    probes = df.select(
        F.struct("*").alias("row"), word.alias("word"), mask.alias("bits")
    )
    joined = probes.join(F.broadcast(bloom), "word", "left")
    might_match = F.col("set_bits").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
    return joined.filter(might_match).select("row.*"), joined.filter(
        ~might_match
    ).select("row.*")


def _bloom_word_and_mask(key: list[Column]) -> tuple[Column, Column]:
    """Hash a key to a Bloom filter word index and a mask of three bit positions in that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 48, 56)
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
