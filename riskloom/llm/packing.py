"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens (tokens that contribute to the loss).
The loss token limit balances the loss for instruction data, where a long prompt may have a short
response or vice versa. Sequences are filled using the dot-product heuristic (Panigrahy et al., 2011),
which selects, among the pieces that fit, the one whose demand best matches the remaining capacity.

    examples = tokenize_instructions(pairs)      # or tokenize_documents(docs)
    sequences = assemble_sequences(assign_sequences(split_examples(examples, limits), limits))

Token IDs are stored as little-endian uint32 in a binary column: ``numpy.frombuffer(ids, "<u4")``.
"""

import math
import os
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import lengths_to_offsets, ship_library, sliced_udf
from riskloom.llm.columns import (
    PassthroughColumns,
    row_hash,
    sanitize_text,
    with_struct_fields,
)
from riskloom.llm.vocabularies import (
    BYTE_PAIR_FILE,
    ID_BYTES,
    byte_pairs,
    pack_ids,
    read_vocabulary,
)
from riskloom.runtime.scratch import materialize_as_table

type TokenizerPath = str | os.PathLike | None


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def tokenize_documents(
    docs: DataFrame, tokenizer: TokenizerPath = None, *, end_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids`` (terminated by ``end_id``) and ``prompt_tokens``.

    ``prompt_tokens`` is 0 because all tokens contribute to the loss. Null text is treated as empty.
    Other columns are preserved unless they share a name with an output column.

    Args:
        tokenizer: Path to a ``tokenizers`` file. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    ids = F.concat(
        _make_encoder_udf(docs, tokenizer)(sanitize_text()), F.lit(pack_ids([end_id]))
    )
    return with_struct_fields(
        docs, F.struct(ids.alias("ids"), F.lit(0).alias("prompt_tokens")), "text"
    )


def tokenize_instructions(
    pairs: DataFrame, tokenizer: TokenizerPath = None, *, end_id: int = 0
) -> DataFrame:
    """Tokenize ``prompt`` then ``response`` as in :func:`tokenize_documents`, excluding the prompt from the loss."""
    encode_udf = _make_encoder_udf(pairs, tokenizer)
    prompt_ids = encode_udf(sanitize_text("prompt"))
    ids = F.concat(
        prompt_ids, encode_udf(sanitize_text("response")), F.lit(pack_ids([end_id]))
    )
    return with_struct_fields(
        pairs,
        F.struct(ids.alias("ids"), _count_tokens(prompt_ids).alias("prompt_tokens")),
        "prompt",
        "response",
    )


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split each example into the fewest pieces that fit within ``limits``, with one row per piece.

    Examples with null or empty ``ids`` are dropped. Null ``prompt_tokens`` is treated as 0.

    Returns:
        The passthrough columns plus each piece's ``ids``, ``start`` offset in the example, ``length``,
        ``loss_tokens`` (counted from the end of the piece) and ``example_tokens``. These overwrite
        any input columns with the same names.
    """
    passthrough = PassthroughColumns(examples, "ids", "prompt_tokens")
    total_tokens = _count_tokens(F.col("ids"))
    stride = min(limits.tokens, limits.loss_tokens)
    prompt_tokens = F.least(F.greatest("prompt_tokens", F.lit(0)), total_tokens)
    # Prompt-only pieces come first, then a mixed piece with the rest of the prompt and the start of the response.
    num_prompt_pieces = F.floor(prompt_tokens / limits.tokens)
    mixed_piece_end = F.least(
        (num_prompt_pieces + 1) * limits.tokens, prompt_tokens + limits.loss_tokens
    )
    num_pieces = (
        num_prompt_pieces
        + 1
        + F.ceil(F.greatest(total_tokens - mixed_piece_end, F.lit(0)) / stride)
    )

    def get_piece_start(piece_idx: Column) -> Column:
        response_piece_start = (
            mixed_piece_end + (piece_idx - num_prompt_pieces - 1) * stride
        )
        return F.least(
            F.when(piece_idx <= num_prompt_pieces, piece_idx * limits.tokens).otherwise(
                response_piece_start
            ),
            total_tokens,
        )

    start = get_piece_start(F.col("piece"))
    stop = get_piece_start(F.col("piece") + 1)
    output_cols = {
        "ids": F.substring(
            "ids",
            (ID_BYTES * start + 1).cast("int"),
            (ID_BYTES * (stop - start)).cast("int"),
        ),
        "start": start,
        "length": stop - start,
        "loss_tokens": F.greatest(stop - F.greatest(start, prompt_tokens), F.lit(0)),
        "example_tokens": total_tokens,
    }
    pieces_df = passthrough.rows.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_pieces - 1))
    ).withColumns(output_cols)
    return passthrough.restore(
        pieces_df.filter(F.col("length") > 0),
        list(output_cols),
        without=["prompt_tokens"],
    )


def assign_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    pool_size: int = 8192,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, overwriting columns with those names.

    Pieces are hash-partitioned into pools that are packed in parallel. The entire row is hashed, so
    drop unneeded columns such as the text first. Every piece is assigned, including duplicates, and
    offsets are contiguous. Ties are broken by the row hash, so packing is deterministic. Sequence
    IDs are unique but not consecutive. Empty input returns an empty DataFrame.

    Args:
        pieces: Output of :func:`split_examples` with the same limits. Requires ``length`` and ``loss_tokens``.
        pool_size: Average number of candidate pieces per pool.
    """
    ship_library(pieces.sparkSession)
    passthrough = PassthroughColumns(pieces, "length", "loss_tokens")
    materialized_df = materialize_as_table(
        passthrough.rows.withColumn("draw", row_hash(passthrough.rows))
    )
    num_pools = max(1, math.ceil(materialized_df.count() / pool_size))
    pooled_df = materialized_df.withColumn("pool", F.pmod("draw", F.lit(num_pools)))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("draw")
        sequence_ids, offsets = pack_by_dot_product(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        pool = pool.append_column(
            "sequence_id", pa.array(sequence_ids * num_pools + pool["pool"].to_numpy())
        )
        return pool.append_column("offset", pa.array(offsets))

    schema = pooled_df.withColumns(
        {"sequence_id": F.col("pool"), "offset": F.col("pool")}
    ).schema
    return passthrough.restore(
        pooled_df.groupBy("pool").applyInArrow(pack_pool, schema),
        ["sequence_id", "offset"],
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with unpadded ``ids`` and ``segments`` (length and loss tokens of each)."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform(
                "pieces", lambda piece: piece.dropFields("offset", "ids")
            ).alias("segments"),
        )
    )


def pack_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID and offset of each piece in a pool. Pieces with equal demands are scored once."""
    capacity = np.array(astuple(limits))
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if not (demands <= capacity).all():
        raise ValueError(
            "A piece exceeds the limits of a sequence; cut the examples with the same limits"
        )
    piece_types, type_indices, remaining_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    pieces_by_type = np.argsort(type_indices, kind="stable")
    type_cursors = lengths_to_offsets(remaining_counts)
    # Normalize each dimension by its limit and weight it by mean demand, so scarcer resources count more.
    weighted_demands = (
        piece_types / capacity * (demands / capacity).mean(axis=0) / capacity
    )
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)

    sequence_id, free_capacity = 0, capacity
    for _ in lengths:
        while (
            type_idx := _select_best_piece_type(
                piece_types, weighted_demands, remaining_counts, free_capacity
            )
        ) is None:
            sequence_id = sequence_id + 1
            free_capacity = capacity
        piece_idx = pieces_by_type[type_cursors[type_idx]]
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits.tokens - free_capacity[0],
        )
        type_cursors[type_idx] += 1
        remaining_counts[type_idx] -= 1
        free_capacity = free_capacity - piece_types[type_idx]
    return sequence_ids, offsets


def _select_best_piece_type(
    piece_types: np.ndarray,
    weighted_demands: np.ndarray,
    remaining_counts: np.ndarray,
    free_capacity: np.ndarray,
) -> int | None:
    """Return the index of the available piece type that fits and has the largest dot product, or None.

    ``piece_types`` must be sorted by length.
    """
    free_tokens, free_segments, free_loss_tokens = free_capacity.tolist()
    within_length = slice(
        piece_types[:, 0].searchsorted(free_tokens, "right") if free_segments else 0
    )
    candidates = np.flatnonzero(
        (remaining_counts[within_length] > 0)
        & (piece_types[within_length, 2] <= free_loss_tokens)
    )
    return (
        candidates[
            (weighted_demands[within_length] @ free_capacity)[candidates].argmax()
        ]
        if len(candidates)
        else None
    )


def _count_tokens(ids: Column) -> Column:
    return F.floor(F.zeroifnull(F.length(ids)) / ID_BYTES)


def _make_encoder_udf(
    df: DataFrame, tokenizer: TokenizerPath
) -> Callable[[Column], Column]:
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(
        read_vocabulary(tokenizer, BYTE_PAIR_FILE)
    )
    return sliced_udf(
        spark,
        lambda texts: byte_pairs(broadcast_vocab.value).encode_batch(texts),
        "binary",
    )
