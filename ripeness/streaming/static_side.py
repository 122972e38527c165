"""Lookup table for the static side of a stream-static join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripeness.operators.scratch import CountedFrame, scratch_table, store

_BUCKET = "_bucket"
_BUCKETS = 1 << 14
# Above this many buckets, an IN filter would skip almost no pages, so it is omitted.
_MAX_LISTED_BUCKETS = 1 << 10


class BucketedLookupTable:
    """Lookup table sorted by join key hash bucket, so a small batch reads little data and needs no shuffle.

    Parquet statistics let the reader skip row groups and pages that contain none of the batch's buckets.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
        bucketed = rows.withColumn(_BUCKET, self._bucket)
        self.rows = scratch_table(
            bucketed.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)
        )

    def covering(self, batch: DataFrame) -> DataFrame:
        """Return the rows to join with `batch`. For a large batch, return all rows, as filtering would add a shuffle."""
        return (
            self.matching(batch)
            if CountedFrame(batch, batch.count()).fits_broadcast
            else self.rows.drop(_BUCKET)
        )

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose join keys appear in `batch`."""
        batch_keys = store(batch.select(self._keys).distinct())
        rows = self.rows
        if batch_keys.count <= _MAX_LISTED_BUCKETS:
            buckets = {
                -1,
                *(
                    bucket
                    for (bucket,) in batch_keys.rows.select(self._bucket).collect()
                ),
            }
            rows = rows.filter(
                f"{_BUCKET} IN ({', '.join(f'{bucket}L' for bucket in buckets)})"
            )
        return rows.join(batch_keys.join_side, self._keys, "left_semi").drop(_BUCKET)
