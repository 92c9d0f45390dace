"""Exact substring deduplication across a corpus, with a count-min sketch prefilter.

Documents are hash-partitioned once into blocks of bounded size, which are then read in three passes.

1. Each block sketches its windows, and the sketches are merged. A sketch never underestimates counts,
   so a window with an estimate of 1 is guaranteed to be unique and is filtered out.
2. The remaining windows are grouped by exact content: first within the block, so that it shuffles a
   frequent passage only once, and then across blocks. All but the first in a group are duplicates.
3. The words covered by duplicate windows are removed.

Shuffling each window separately would copy every word many times, so a window's routing key is the
minimum hash of its n-grams. Identical windows share that key, as do most adjacent windows, which are
shuffled as one run of words. To limit skew, the sketch also counts routing keys, and windows with a
hot key are routed by their own hash instead.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.batches import (
    binary_array_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    ship_library,
    text_bytes,
)
from riskloom.llm.columns import PassthroughColumns
from riskloom.llm.count_min import (
    ESTIMATE_SCHEMA,
    PARTIAL_SCHEMA,
    SATURATED,
    ShardedCountMin,
)
from riskloom.llm.words import TokenizedTexts, mix64, split_words

_PHRASE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPEAT_SCHEMA = "block long, first long, windows long"
_OUTPUT_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start: long, stop: long>>",
}


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    block_bytes: int = 4 << 20,
    crowded_route: int = SATURATED,
) -> DataFrame:
    """Remove from ``text`` every window of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last) and by position within a text. Rows with the
    same id are ordered by text, and among duplicate rows one counts as the first occurrence.
    Windows are matched against the original input. Each word is removed with its trailing whitespace
    and everything else is preserved, so null, empty and duplicate-free texts are unchanged. A text is
    never split across blocks, whatever its length, and rows with the same id go to the same block.
    Empty input returns an empty result.

    Args:
        block_bytes: Bytes of text that a task processes at a time. The sketch grows with the number of blocks.
        crowded_route: Window count at which a routing key is treated as hot and split, at most ``SATURATED``.

    Returns:
        All input rows and columns, plus ``n_words``, ``n_removed`` and ``removed`` (the ``start`` and
        ``stop`` of each removed span of words). Existing columns with those names are replaced.
    """
    ship_library(docs.sparkSession)
    n_blocks = max(
        math.ceil(text_bytes(docs) / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _SubstringDedupSteps(
        window,
        ShardedCountMin(shards=n_blocks, width=block_bytes),
        2 * n_blocks,
        crowded_route,
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks_df = passthrough.rows.withColumns(
        {
            "text": F.col("text").cast("string"),
            "block": F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)),
        }
    )
    by_block = blocks_df.groupBy("block")
    run_schema = f"{_REPEAT_SCHEMA}, bucket long, doc_id {blocks_df.schema['doc_id'].dataType.simpleString()}, words binary"
    output_schema = blocks_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _OUTPUT_COLUMNS.items()}
    ).schema

    partial_sketches_df = _apply_per_group(by_block, steps.sketch_block, PARTIAL_SCHEMA)
    estimates_df = _apply_per_group(
        partial_sketches_df.groupBy("shard"), steps.count_min.merge, ESTIMATE_SCHEMA
    )
    candidate_runs_df = _apply_per_block(
        by_block, estimates_df, steps.suspect_runs, run_schema
    )
    duplicates_df = _apply_per_group(
        candidate_runs_df.groupBy("bucket"), steps.repeats_in_bucket, _REPEAT_SCHEMA
    )
    deduplicated_df = _apply_per_block(
        by_block, duplicates_df, steps.cut_block, output_schema
    )
    return passthrough.restore(deduplicated_df, list(_OUTPUT_COLUMNS))


def _apply_per_group(
    groups: GroupedData, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``step`` to each group. The lambda stops Spark from mistaking ``self`` for a grouping key parameter."""
    return groups.applyInArrow(lambda rows: step(rows), schema)


def _apply_per_block(
    blocks: GroupedData,
    other_df: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup the documents with ``other_df`` by block and apply ``step``. All steps reuse one shuffle of the text."""
    return blocks.cogroup(other_df.groupBy("block")).applyInArrow(
        lambda docs, rows: step(docs, rows), schema
    )


@dataclass(frozen=True)
class _SubstringDedupSteps:
    """Per-block and per-bucket steps. A window is identified by its block and the index of its ``first`` word in it."""

    window: int
    count_min: ShardedCountMin
    buckets: int
    crowded_route: int

    def sketch_block(self, docs: pa.Table) -> pa.Table:
        words = split_words(docs["text"])
        keys = np.concatenate(self._hashes_and_routes(words, self._windows(words)[0]))
        return self.count_min.sketch(docs["block"][0].as_py(), keys)

    def suspect_runs(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return runs of candidate duplicate windows with their text, and runs of confirmed duplicates without it."""
        docs, block = _sort_documents(docs), docs["block"][0].as_py()
        words = split_words(docs["text"])
        starts, doc_indices = self._windows(words)
        hashes, routing_keys = self._hashes_and_routes(words, starts)
        counts, key_counts = np.split(
            self.count_min.estimates(np.concatenate([hashes, routing_keys]), estimates),
            2,
        )
        routing_keys = np.where(key_counts < self.crowded_route, routing_keys, hashes)

        is_candidate = counts > 1
        starts = starts[is_candidate]
        doc_indices = doc_indices[is_candidate]
        is_duplicate = self._seen_before(words, starts)
        buckets = np.where(
            is_duplicate,
            -1 - block,
            (routing_keys[is_candidate] % np.uint64(self.buckets)).astype(np.int64),
        )
        run_offsets, lengths = _find_consecutive_runs(starts, doc_indices, buckets)
        byte_starts = words.starts[starts[run_offsets]]
        sizes = np.where(
            is_duplicate[run_offsets],
            0,
            words.stops[starts[run_offsets] + lengths + self.window - 2] - byte_starts,
        )
        return pa.table(
            {
                "block": np.full(len(run_offsets), block),
                "first": starts[run_offsets],
                "windows": lengths,
                "bucket": buckets[run_offsets],
                "doc_id": docs["doc_id"].take(doc_indices[run_offsets]),
                "words": _extract_substrings(words.data, byte_starts, sizes),
            }
        )

    def repeats_in_bucket(self, runs: pa.Table) -> pa.Table:
        """Return the runs of windows that duplicate earlier ones. Negative buckets hold only confirmed duplicates."""
        if runs["bucket"][0].as_py() < 0:
            return runs.select(["block", "first", "windows"])
        runs = runs.sort_by("doc_id")
        words = split_words(runs["words"])
        starts, row_indices = self._windows(words)
        is_duplicate = self._seen_before(words, starts)
        run_offsets, lengths = _find_consecutive_runs(
            starts[is_duplicate], row_indices[is_duplicate]
        )
        starts = starts[is_duplicate][run_offsets]
        row_indices = row_indices[is_duplicate][run_offsets]
        starts_in_block = (
            runs["first"].to_numpy()[row_indices] + starts - words.bounds[row_indices]
        )
        return pa.table(
            {
                "block": runs["block"].take(row_indices),
                "first": starts_in_block,
                "windows": lengths,
            }
        )

    def cut_block(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        docs = _sort_documents(docs)
        words = split_words(docs["text"])
        starts = duplicates["first"].to_numpy()
        stops = starts + duplicates["windows"].to_numpy() + self.window - 1
        removed_indices = np.flatnonzero(_range_mask(len(words.ids), starts, stops))
        doc_indices = np.searchsorted(words.bounds, removed_indices, "right") - 1
        run_offsets, lengths = _find_consecutive_runs(removed_indices, doc_indices)
        starts = removed_indices[run_offsets]
        doc_indices = doc_indices[run_offsets]

        byte_starts = words.starts[starts]
        byte_stops = np.minimum(
            np.append(words.starts, len(words.data))[starts + lengths],
            words.offsets[doc_indices + 1],
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
        retained = words.data[~_range_mask(len(words.data), byte_starts, byte_stops)]
        texts = binary_array_from_buffers(
            retained,
            words.offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
        ).view(pa.string())
        starts_in_doc = starts - words.bounds[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts_in_doc, starts_in_doc + lengths], ["start", "stop"]
        )
        columns = dict(zip(docs.column_names, docs.columns)) | {
            "text": pc.if_else(docs["text"].is_valid(), texts, None),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(lengths)[span_offsets]),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
        return pa.table(columns)

    def _windows(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's starting word index and the index of the text that contains it."""
        counts = np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        return concat_ranges(words.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def _hashes_and_routes(
        self, words: TokenizedTexts, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        word_hashes = words.hashes()
        ngram_size = min(_PHRASE_WORDS, self.window)
        window_hashes = _ngram_hashes(word_hashes, self.window)
        min_hashes = sliding_window_view(
            _ngram_hashes(word_hashes, ngram_size), len(window_hashes)
        ).min(axis=0)
        return window_hashes[starts], mix64(min_hashes[starts])

    def _seen_before(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the windows whose words exactly match an earlier window in ``starts``."""
        if not len(starts):
            return np.zeros(0, bool)
        contents = sliding_window_view(words.ids, self.window)[starts]
        group_ids = (
            binary_array_from_buffers(
                contents, np.arange(len(starts) + 1) * self.window
            )
            .dictionary_encode()
            .indices
        )
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[np.unique(group_ids.to_numpy(), return_index=True)[1]] = False
        return is_duplicate


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive words."""
    combined = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for shifted in sliding_window_view(hashes, len(combined)):
        combined *= _MULTIPLIER
        combined += shifted
    return mix64(combined)


def _find_consecutive_runs(
    values: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of consecutive integers with the same labels."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = np.diff(values) != 1
    for label in labels:
        is_run_start[1:] |= label[1:] != label[:-1]
    run_offsets = np.flatnonzero(is_run_start)
    return run_offsets, np.diff(run_offsets, append=len(values))


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    text = data.tobytes()
    return pa.array(
        [
            text[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ],
        pa.binary(),
    )


def _range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, stop)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas, out=deltas)[:-1] > 0
