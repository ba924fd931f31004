"""Deterministic train/test split and fold assignment.

Splits use a hash of a key instead of a random number generator. ``DataFrame.randomSplit`` depends
on input partitioning, so its splits change with cluster size; hash-based splits do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

# Seed and training fraction used by the study.
SEED = 5043
TRAIN_FRACTION = 0.7

TRAIN = "train"
TEST = "test"

_RANDOM_RESOLUTION = 1 << 53


def assign_split(
    row_key: Column, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign each key independently to train with probability ``train_share``, else to test."""
    uniform_hash = (
        pmod(xxhash64(lit(seed), row_key), lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION
    )
    return when(uniform_hash < train_share, TRAIN).otherwise(TEST)


def assign_fold(key: Column, n_folds: int) -> Column:
    """Return the first four hex digits of the key's MD5 modulo ``n_folds``, or 0 for a null key.

    MD5 is used so that other systems can reproduce the assignment.
    """
    digest = conv(substring(md5(key), 1, 4), 16, 10).cast("int")
    return coalesce(digest % n_folds, lit(0))


def keyed_side(key: Column, train_share: float = TRAIN_FRACTION) -> Column:
    """Assign rows sharing a key to one split. ``train_share`` is rounded to the nearest tenth."""
    return when(assign_fold(key, 10) < round(10 * train_share), TRAIN).otherwise(TEST)
