"""Exact deduplication by Grace hashing.

Records are spilled to files in the shared scratch space and partitioned into buckets by content hash.
A bucket that fits in memory is deduplicated with an open-addressing hash table that compares full
contents. Oversized buckets are spilled again and repartitioned with a different hash until every
bucket fits. Hash partitioning cannot split duplicates of one text, so they are pre-aggregated within
each batch before spilling, and only the highest-ranked record moves on to the next stage.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.batches import rebatch, ship_library, to_python_list
from riskloom.llm.columns import WHITESPACE, PassthroughColumns
from riskloom.operators.joins import lookup_join
from riskloom.runtime.scratch import materialize_as_table

_RECORD_COLUMNS = ["record", "doc_id", "text", "code_points", "bytes"]
_DEDUP_COLUMNS = ["leader", "keep_id", "group_size"]

# Per-record memory overhead in bytes, excluding the text.
_RECORD_OVERHEAD = 128

# A bucket with at most this many records is treated as fitting in memory regardless of size. This is also
# the minimum pre-aggregation batch size, so duplicates of even the longest text are reduced at each level.
_SMALL_BUCKET_RECORDS = 4


def mark_exact_duplicates(
    docs: DataFrame, *, ignored: str = WHITESPACE, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Group rows whose ``text`` is identical after removing the ASCII characters in ``ignored``.

    Each group keeps the row with the most code points, breaking ties by smallest ``doc_id`` with nulls
    last. Exactly one of a set of identical rows is kept. Null text is treated as empty, and texts are
    compared in full regardless of length. Empty input returns an empty result.

    Args:
        bucket_bytes: Maximum number of bytes loaded into one hash table.

    Returns:
        All input rows and columns, plus ``keep_id`` (the id of the kept row), ``group_size``, ``kept``
        and ``text_sha256`` (of the normalized text), which replace any columns of the same name.
    """
    ship_library(docs.sparkSession)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    records = passthrough.rows.withColumns(
        {
            "text": F.col("text").cast("string"),
            "record": F.monotonically_increasing_id(),
            "code_points": F.zeroifnull(F.char_length("text")),
            "bytes": F.zeroifnull(F.octet_length("text")).cast("long")
            + _RECORD_OVERHEAD,
            "copies": F.lit(1).cast("long"),
        }
    )
    grouped = _GraceHashDeduplicator(ignored.encode("ascii"), bucket_bytes).settle(
        records
    )
    marked = grouped.withColumn("kept", F.col("record") == F.col("leader"))
    return passthrough.restore(marked, ["keep_id", "group_size", "kept", "text_sha256"])


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with the same columns as ``docs``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return passthrough.restore(
        mark_exact_duplicates(passthrough.rows, **options).filter("kept"), []
    )


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> list[int]:
    """Return the index of each value's first occurrence, using a hash table with linear probing."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots: list[int | None] = [None] * (mask + 1)
    first_indices = []
    for index, (content, hash_code) in enumerate(zip(contents, hashes)):
        slot = hash_code & mask
        while (entry := slots[slot]) is not None and not (
            hashes[entry] == hash_code and contents[entry] == content
        ):
            slot = (slot + 1) & mask
        if entry is None:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices


@dataclass(frozen=True)
class _GraceHashDeduplicator:
    ignored: bytes
    bucket_bytes: int

    def settle(self, records: DataFrame, level: int = 0) -> DataFrame:
        """Add the deduplication columns of each record's full group. Each record represents ``copies`` rows."""
        spilled = materialize_as_table(
            records.mapInArrow(
                self._merge_neighbours, _add_dedup_fields(records.schema)
            )
        )
        leaders = spilled.filter(F.col("record") == F.col("leader"))
        total_bytes = leaders.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
        num_buckets = max(
            math.ceil(2 * total_bytes / self.bucket_bytes),
            records.sparkSession.sparkContext.defaultParallelism,
        )
        bucket = F.pmod(F.xxhash64("text_sha256", F.lit(level)), F.lit(num_buckets))
        leaders = leaders.select(
            *_RECORD_COLUMNS,
            F.col("group_size").alias("copies"),
            bucket.alias("bucket"),
        )

        merged = self._settle_buckets(leaders, level).filter(
            F.col("group_size") > F.col("copies")
        )
        updates = merged.select(
            F.col("record").alias("leader"), F.struct(*_DEDUP_COLUMNS).alias("news")
        )
        resolved = F.coalesce("news", F.struct(*_DEDUP_COLUMNS))
        return lookup_join(spilled, updates, ["leader"]).withColumns(
            {name: resolved[name] for name in _DEDUP_COLUMNS}
        )

    def _settle_buckets(self, leaders: DataFrame, level: int) -> DataFrame:
        sizes = leaders.groupBy("bucket").agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("records")
        )
        oversized = sizes.filter(
            (F.col("bytes") > self.bucket_bytes)
            & (F.col("records") > _SMALL_BUCKET_RECORDS)
        )
        overflow_bytes, overflow_count = oversized.agg(
            F.sum("bytes"), F.sum("records")
        ).first()
        if not overflow_count:
            return self._in_memory(leaders)
        in_memory, overflow = (
            lookup_join(leaders, oversized.select("bucket"), ["bucket"], how)
            for how in ("anti", "semi")
        )
        num_partitions = max(
            1,
            min(
                overflow_bytes // (4 * self.bucket_bytes),
                overflow_count // (4 * _SMALL_BUCKET_RECORDS),
            ),
        )
        sort_keys = F.xxhash64(F.translate("text", self.ignored.decode(), "")), "record"
        sorted_df = (
            overflow.drop("bucket")
            .repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        overflow_result = self.settle(sorted_df, level + 1).select(
            "record", "copies", *_DEDUP_COLUMNS
        )
        return self._in_memory(in_memory).unionByName(overflow_result)

    def _in_memory(self, leaders: DataFrame) -> DataFrame:
        schema = _add_dedup_fields(leaders.schema)
        output_schema = StructType(
            [schema[name] for name in ("record", "copies", *_DEDUP_COLUMNS)]
        )

        def mark_bucket_duplicates(bucket: pa.Table) -> pa.Table:
            return self._group(bucket).select(output_schema.names)

        return leaders.groupBy("bucket").applyInArrow(
            mark_bucket_duplicates, output_schema
        )

    def _merge_neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, self.bucket_bytes, _SMALL_BUCKET_RECORDS):
            yield from self._group(batch).to_batches()

    def _group(self, records: pa.Table) -> pa.Table:
        """Mark duplicates within this table only. The highest-ranked records are inserted first and become leaders."""
        records = records.sort_by(
            [
                ("code_points", "descending"),
                ("doc_id", "ascending"),
                ("record", "ascending"),
            ]
        )
        texts = to_python_list(records["text"].cast(pa.large_binary()).fill_null(b""))
        contents = [text.translate(None, self.ignored) for text in texts]
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        leader_indices = np.array(
            find_first_occurrences(
                contents, [int(digest[:16], 16) for digest in digests]
            )
        )
        group_sizes = np.zeros(len(records), np.int64)
        np.add.at(group_sizes, leader_indices, records["copies"].to_numpy())
        return (
            records.append_column("leader", records["record"].take(leader_indices))
            .append_column("keep_id", records["doc_id"].take(leader_indices))
            .append_column("group_size", pa.array(group_sizes[leader_indices]))
            .append_column("text_sha256", pa.array(digests))
        )


def _add_dedup_fields(schema: StructType) -> StructType:
    extended = (
        StructType(list(schema.fields))
        .add("leader", "long")
        .add("keep_id", schema["doc_id"].dataType)
    )
    return extended.add("group_size", "long").add("text_sha256", "string")
