"""Hot key detection and salted joins for skewed data."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import shuffle_width

SAMPLES_PER_PARTITION = 64
MAX_SAMPLE_SIZE = 2**18
CHUNKS_PER_PARTITION = 8
LARGEST_BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame, count: int) -> bool:
    """Return whether ``count`` rows of ``df`` are small enough to broadcast, assuming fixed-width columns."""
    return count * 8 * (len(df.columns) + 1) <= LARGEST_BROADCAST_BYTES


def fingerprint(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def choose_split_points(sort_keys: DataFrame) -> list[tuple]:
    """Return sorted rows of ``sort_keys`` that split every hot key into chunks much smaller than a partition.

    The first column is the key's fingerprint and the others uniquely identify its rows. A key is hot if it
    has more rows than an average partition. This is estimated from a bounded sample, which runs one job.
    """
    num_partitions = shuffle_width(sort_keys.sparkSession)
    num_slots = min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLE_SIZE)
    hot_key_threshold = max(num_slots // num_partitions, CHUNKS_PER_PARTITION)
    step = hot_key_threshold // CHUNKS_PER_PARTITION

    # Keeping the row with the smallest hash in each slot gives a uniform sample, regardless of input size.
    row_hash = F.xxhash64(*sort_keys.columns)
    sample_df = sort_keys.groupBy(
        F.pmod(row_hash, F.lit(num_slots)).alias("_slot")
    ).agg(*(F.min_by(name, row_hash) for name in sort_keys.columns))
    sample = sorted(tuple(row) for row in sample_df.drop("_slot").collect())

    split_points = []
    for _, group in groupby(sample, key=itemgetter(0)):
        key_samples = list(group)
        if len(key_samples) > hot_key_threshold:
            split_points += key_samples[step::step]
    return split_points


@dataclass(frozen=True)
class Salting:
    """Salted joins that spread a hot key's rows over several tasks and replicate the other side's rows to each.

    Adaptive query execution does not split a skewed join whose other side has just been aggregated by
    the join key, which is the usual case when joining a per-group aggregate back to its rows.
    ``hot_keys`` maps a number of salt buckets, a power of two, to the fingerprints of the keys that use it.
    """

    keys: Sequence[str]
    hot_keys: Mapping[int, Sequence[int]]
    salt: str = "_salt"

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Salting":
        """Detect the hot keys in ``df``, whose rows must be distinct."""
        split_points = choose_split_points(
            df.select(
                fingerprint(keys).alias("key"), F.xxhash64(*df.columns).alias("row")
            )
        )
        hot_keys = defaultdict(list)
        for key, count in Counter(key for key, _ in split_points).items():
            hot_keys[2 ** count.bit_length()].append(key)
        return cls(keys, hot_keys)

    @property
    def columns(self) -> list[str]:
        """The join keys for the outputs of ``scatter`` and ``replicate``."""
        return [*self.keys, self.salt] if self.hot_keys else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.salt, F.pmod(F.xxhash64(*df.columns), self.ways))
            if self.hot_keys
            else df
        )

    def replicate(self, other: DataFrame) -> DataFrame:
        return (
            other.withColumn(self.salt, F.explode(F.sequence(F.lit(0), self.ways - 1)))
            if self.hot_keys
            else other
        )

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with ``other`` on the keys, using an inner or left join."""
        return (
            self.scatter(df)
            .join(self.replicate(other), self.columns, how)
            .drop(self.salt)
        )

    @property
    def ways(self) -> Column:
        key_hash = fingerprint(self.keys)
        bucket_counts = (
            F.when(key_hash.isin(list(hashes)), num_buckets)
            for num_buckets, hashes in self.hot_keys.items()
        )
        return F.coalesce(*bucket_counts, F.lit(1)).cast("long")


def salted_join(
    df: DataFrame, other: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``df`` and run a salted join. ``df`` is read twice, so it should be cheap to compute."""
    return Salting.of(df, *keys).join(df, other, how)


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, max_table_rows: int, how: str = "inner"
) -> DataFrame:
    """Join with a lookup table: a broadcast join if ``max_table_rows`` is small enough, otherwise a salted join."""
    if fits_broadcast(table, max_table_rows):
        return df.join(F.broadcast(table), key, how)
    return salted_join(df, table, key, how=how)
