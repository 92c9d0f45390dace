"""Incremental token counts that are updated after edits without re-encoding whole documents.

:func:`index_tokens` encodes a corpus once and stores a segment tree alongside each text. Save that
table, then pass it to :func:`apply_edits` with an edit log to produce its next version.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.batches import SLICE_BYTES, ship_library, sliced_udf, to_python_list
from riskloom.llm.columns import sanitize_text
from riskloom.llm.segment_tree import SegmentTree
from riskloom.llm.vocabularies import (
    BYTE_PAIR_FILE,
    BytePairEncoder,
    byte_pairs,
    read_vocabulary,
)

_COUNTER_COLUMNS = ("n_tokens", "tokens_before", "n_edits", "reencoded_chars")
_ROWS_PER_STEP = 512


class _EditLogEntry(NamedTuple):
    """A document if ``tree`` is set, otherwise an edit to the preceding documents with the same id."""

    doc_id: Any
    text: str
    tree: bytes | None
    start: int | None
    deleted: int | None


def index_tokens(
    docs: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    *,
    leaf_chars: int = 256
) -> DataFrame:
    """Count the tokens in each full ``text``, without special tokens, and build its segment tree.

    A null text becomes an empty string with 0 tokens. Each input row produces one output row, regardless
    of its id or any duplicates. Other columns are ignored. Empty input returns an empty result.

    Args:
        tokenizer: Path to a ``tokenizers`` file. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
        leaf_chars: Approximate number of characters that are re-encoded after a small edit.

    Returns:
        ``doc_id``, ``text``, ``tree`` and ``n_tokens``.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_vocabulary(tokenizer, BYTE_PAIR_FILE)
    )

    def build_trees(texts: pa.Array) -> pa.Array:
        encoder = byte_pairs(broadcast_tokenizer.value)
        trees = [
            SegmentTree.build(text, encoder, leaf_chars)
            for text in to_python_list(texts)
        ]
        columns = [
            pa.array([tree.nodes for tree in trees]),
            pa.array([tree.n_tokens for tree in trees], pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["tree", "n_tokens"])

    tree_col = sliced_udf(spark, build_trees, "tree binary, n_tokens long")(
        sanitize_text()
    )
    return docs.select(
        "doc_id", sanitize_text().alias("text"), tree_col.alias("built")
    ).select("doc_id", "text", "built.*")


def apply_edits(
    index_df: DataFrame,
    edits_df: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    *,
    leaf_chars: int = 256
) -> DataFrame:
    """Apply edits to an index from :func:`index_tokens`, re-encoding only the regions around the edits.

    Each document's edits are streamed, so memory usage does not depend on the number of edits.

    Args:
        edits_df: ``doc_id``, ``edit_id``, ``start``, ``deleted`` and ``inserted``. Each edit replaces
            ``deleted`` code points from ``start`` (zero-based and clamped to the text) in the result of
            the previous edits. Edits are applied in ``edit_id`` order, nulls first, with ties broken by
            the other columns; duplicate edits are each applied. A null ``start`` or ``deleted`` is
            treated as 0 and a null ``inserted`` as empty. An edit applies to every row with its
            ``doc_id``, and is ignored if that id is null.
        tokenizer: Must be the tokenizer that the index was built with.

    Returns:
        All rows of the updated index, plus ``tokens_before``, ``n_edits`` and ``reencoded_chars``.
    """
    spark = index_df.sparkSession
    ship_library(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_vocabulary(tokenizer, BYTE_PAIR_FILE)
    )
    valid_edits_df = edits_df.where(F.col("doc_id").isNotNull()).select(
        "doc_id",
        "edit_id",
        sanitize_text("inserted").alias("text"),
        *(
            F.zeroifnull(F.col(name).cast("long")).alias(name)
            for name in ("start", "deleted")
        ),
    )
    entries_df = (
        index_df.select("doc_id", "text", "tree")
        .unionByName(valid_edits_df, allowMissingColumns=True)
        .repartition("doc_id", F.when(F.isnull("doc_id"), F.hash("text")))
        .sortWithinPartitions(
            "doc_id", F.isnull("tree"), "edit_id", "start", "deleted", "text"
        )
        .select(*_EditLogEntry._fields)
    )
    schema = entries_df.select(
        "doc_id",
        "text",
        "tree",
        *(F.lit(0).cast("long").alias(name) for name in _COUNTER_COLUMNS),
    ).schema

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _replay_edits(
                _iter_entries(batches),
                byte_pairs(broadcast_tokenizer.value),
                leaf_chars,
            ),
            to_arrow_schema(schema),
        )

    return entries_df.mapInArrow(replay_partition, schema)


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_EditLogEntry]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            yield from map(
                _EditLogEntry, *batch.slice(start, _ROWS_PER_STEP).to_pydict().values()
            )


def _replay_edits(
    entries: Iterable[_EditLogEntry], encoder: BytePairEncoder, leaf_chars: int
) -> Iterator[tuple]:
    for doc_id, group in groupby(entries, attrgetter("doc_id")):
        for history in [group] if doc_id is not None else ([entry] for entry in group):
            yield from _replay_document(doc_id, history, encoder, leaf_chars)


def _replay_document(
    doc_id: Any,
    history: Iterable[_EditLogEntry],
    encoder: BytePairEncoder,
    leaf_chars: int,
) -> Iterator[tuple]:
    trees = []
    initial_counts = []
    reencoded_counts = []
    n_edits = 0
    for entry in history:
        if entry.tree is not None:
            trees.append(SegmentTree.load(entry.text, entry.tree))
            initial_counts.append(trees[-1].n_tokens)
            reencoded_counts.append(0)
            continue
        n_edits += 1
        for i, tree in enumerate(trees):
            reencoded_counts[i] += tree.replace(
                entry.start, entry.deleted, entry.text, encoder, leaf_chars
            )
    for tree, tokens_before, reencoded_chars in zip(
        trees, initial_counts, reencoded_counts
    ):
        yield doc_id, tree.text, tree.nodes, tree.n_tokens, tokens_before, n_edits, reencoded_chars


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[1]) + len(row[2])
        if size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
