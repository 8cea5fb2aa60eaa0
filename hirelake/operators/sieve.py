"""A Bloom filter built from DataFrame operations, used to prune wide rows before a join.

Joining a wide table to one that is too large to broadcast shuffles every row, even when few match.
The filter identifies rows that cannot match without shuffling them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import unique_column_name

# Maximum number of 64-bit words in the broadcast filter, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over join keys, with possible false positives but no false negatives.

    The false positive rate stays below 3% for up to 30 million keys. Exceeding that affects
    performance, not correctness. Null is treated as a regular key value. Key columns must have
    the same types on both sides.
    """

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a Bloom filter from the keys in ``df``."""
        word_index, mask = _hash_to_word_and_mask(keys)
        return cls(
            df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits")), keys
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that is false only for rows whose key is definitely absent."""
        word_index, mask = _hash_to_word_and_mask(self.keys)
        index_col = unique_column_name(df, "sieve_word")
        bits_col = unique_column_name(df, "sieve_bits")
        return (
            df.join(
                F.broadcast(self.words.toDF(index_col, bits_col)),
                word_index == F.col(index_col),
                "left",
            )
            .withColumn(flag_col, F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask))
            .drop(index_col, bits_col)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        flag_col = unique_column_name(df, "possible")
        flagged = self.mark(df, flag_col)
        return flagged.filter(flag_col).drop(flag_col), flagged.filter(
            ~F.col(flag_col)
        ).drop(flag_col)


def _hash_to_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Hash a key to a word index and a mask with up to three bits set."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    bits = (F.call_function("shiftleft", one, shift) for shift in shifts)
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
