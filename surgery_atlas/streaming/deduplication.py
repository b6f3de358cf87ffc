"""Deduplicate a stream by key, regardless of how late or how often duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``. There is no watermark, so state is never evicted.

    Unlike an aggregation, streaming deduplication has no map-side combine. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key can't skew a partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
