"""Identify rows that cannot be duplicates, so that deduplication does not need to shuffle them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, regardless of the number of duplicate keys.
BITMAP_WORDS = 2**20


def split_duplicate_candidates(
    rows: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is definitely unique and not in ``known``, and possible duplicates.

    ``known`` must contain only the key columns. Only keys are shuffled: each duplicate key is hashed to one bit
    of a broadcast bitmap, as in a Bloom filter. A false positive only puts a unique row among the possible
    duplicates. ``rows`` is read more than once.
    """
    keys = known.columns
    key_hash = F.xxhash64(*known.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    key_counts_df = (
        rows.select(*keys)
        .union(known)
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = (
        key_counts_df.where("_copies > 1")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_duplicate_candidate = F.bit_get(F.coalesce("_bits", F.lit(0)), bit_index) == 1
    return joined_df.where(~is_duplicate_candidate).select(
        *rows.columns
    ), joined_df.where(is_duplicate_candidate).select(*rows.columns)
