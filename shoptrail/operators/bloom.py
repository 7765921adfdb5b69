"""A distributed Bloom filter, stored as a DataFrame of 64-bit words.

This is a blocked Bloom filter: all bits of a member fall in the same word (Putze et al., 2007), so
membership tests and inserts need only a single shuffle by word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At this load the false positive rate is about 1 in 250.
MEMBERS_PER_WORD = 4
BITS_PER_MEMBER = 7


def words_for_capacity(capacity: int) -> int:
    """Return the number of words a filter needs to hold ``capacity`` members."""
    return capacity // MEMBERS_PER_WORD + 1


def bloom_signature(member_column: str, num_words: int) -> tuple[Column, Column]:
    """Return a member's ``word`` index and ``bits`` mask for a filter of ``num_words`` words."""
    bit_hash = F.xxhash64(member_column, F.lit("bits"))
    one = F.lit(1).cast("long")
    bit_masks = (
        F.call_function(
            "shiftleft", one, F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(BITS_PER_MEMBER)
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    return F.pmod(F.xxhash64(member_column), F.lit(num_words)).alias(
        "word"
    ), bits.alias("bits")


def merge(signatures: DataFrame) -> DataFrame:
    """Merge member signatures and existing filter words into a single filter."""
    return signatures.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def flag_unseen(signatures: DataFrame, order_column: str) -> DataFrame:
    """Add ``unseen``, true when the member is definitely absent from all rows with a lower integer ``order_column``."""
    preceding_window = (
        Window.partitionBy("word")
        .orderBy(order_column)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = F.zeroifnull(F.bit_or("bits").over(preceding_window))
    return signatures.withColumn(
        "unseen", seen_bits.bitwiseAND(F.col("bits")) != F.col("bits")
    )
