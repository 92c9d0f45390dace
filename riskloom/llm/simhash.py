"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity search."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.anchor_points import find_near_duplicate_edges
from riskloom.llm.batches import sliced_udf, to_python_list
from riskloom.llm.columns import PassthroughColumns, sanitize_text
from riskloom.llm.components import connected_components
from riskloom.operators.joins import lookup_join
from riskloom.runtime.scratch import materialize_as_table

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Shingles, including repeats, are taken from the full text with ASCII letters lowercased. A text
    shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint 0, which
    is matched like any other. Tied bits are 0. Fingerprints are deduplicated before the search.

    Returns:
        One row per input row, including duplicates: ``doc_id``, ``fingerprint`` (64 bits as a long),
        ``component_id`` (the group's smallest id; null only if all its ids are null) and ``group_size``.
        Other columns are ignored. Empty input returns an empty result.
    """
    grouped_df = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size)
    return grouped_df.select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Exactly one is kept even if ids or rows are duplicated.
    """
    decisions_df = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size)
        .filter(F.col("group_size") > 1)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.bool_or(F.col("keeper") == F.col("rank")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT stays OR rows > 1")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    flagged_df = lookup_join(
        passthrough.rows.withColumn("text_hash", F.xxhash64("text")),
        decisions_df,
        ["doc_id", "text_hash"],
    )
    deduplicated_df = flagged_df.filter("stays").dropDuplicates(["doc_id", "text_hash"])
    return passthrough.restore(
        flagged_df.filter("stays IS NULL").unionByName(deduplicated_df), []
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of a text's shingles."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            simhash(text, shingle_words)
            for text in to_python_list(texts.cast(pa.large_binary()))
        ],
        pa.int64(),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's identifying sort key as ``rank``, and the minimum rank in its group as ``keeper``."""
    simhash_udf = sliced_udf(
        docs.sparkSession, partial(_simhash_batch, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize_as_table(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            simhash_udf(sanitize_text()).alias("fingerprint"),
        )
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df.select("fingerprint").distinct(), max_distance, cell_size
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "root")
    members_df = lookup_join(
        fingerprints_df, components_df, ["fingerprint"]
    ).withColumns(
        {
            "root": F.coalesce("root", "fingerprint"),
            "rank": F.struct(
                F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash"
            ),
        }
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("rank").alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members_df, groups_df.filter(F.col("group_size") > 1), ["root"]
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", "rank"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
