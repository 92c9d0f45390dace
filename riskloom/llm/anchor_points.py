"""Hamming distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code. Each fingerprint is indexed under its home anchor,
the one that covers it, and probes every anchor within the covering radius plus the threshold. By the
triangle inequality it probes the home anchor of every nearby fingerprint, so comparing an anchor's
indexed fingerprints (``residents``) with its probes (``visitors``) finds every matching pair.

Covering all 64 bits would take about 10,000 probes per fingerprint. However, fingerprints within
distance ``d`` are within ``d // 2`` on at least one half, so each half is covered separately by the
perfect Hamming code on 31 of its bits: 2^27 anchors in total, and about 31 probes for a distance of 3.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import literals
from riskloom.llm.batches import ship_library
from riskloom.llm.components import spanning_stars
from riskloom.operators.joins import lookup_join

_CHECK_BITS = 5
_CODE_BITS = 31
_COVERING_RADIUS = 1
_MAX_DISTANCE = 7
_MAX_BUFFERED_EDGES = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``parent``) between distinct fingerprints that span each near-duplicate cluster.

    Args:
        cell_size: Approximate limit on the indexed fingerprints, and separately the probes, compared at once.
            To mitigate skew, larger anchors are split into a grid of such cells, distributed across tasks.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    ship_library(fingerprints.sparkSession)
    cell_keys = ["anchor", "row", "column"]
    cells = (
        _assign_grid_cells(assign_anchors(fingerprints, max_distance), cell_size)
        .repartition(*cell_keys)
        .groupBy(*cell_keys)
        .agg(
            F.collect_list(F.when(F.col("resides"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~F.col("resides"), F.col("fingerprint"))).alias(
                "visitors"
            ),
        )
        .filter(F.array_min("residents") < F.array_max("visitors"))
    )
    compare = partial(_compare_within_cells, max_distance=max_distance)
    return cells.select("residents", "visitors").mapInArrow(
        compare, "node long, parent long"
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and probed ``anchor``, with ``home`` flagging its home anchors."""
    halves = F.array(
        *(
            F.shiftrightunsigned("fingerprint", n).bitwiseAND((1 << _CODE_BITS) - 1)
            for n in (0, 32)
        )
    )
    words = fingerprints.select(
        "fingerprint", F.posexplode(halves).alias("half", "word")
    )
    flip_masks = F.get(
        _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2),
        _syndrome(F.col("word")),
    )
    return words.withColumn("flip", F.explode(flip_masks)).select(
        "fingerprint",
        (2 * F.col("word").bitwiseXOR(F.col("flip")) + F.col("half")).alias("anchor"),
        (F.bit_count("flip") <= _COVERING_RADIUS).alias("home"),
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is 0 only for codewords."""
    masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    )
    return reduce(
        add,
        (
            F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << n)
            for n, mask in enumerate(masks)
        ),
    )


def _flips_by_syndrome(max_flips: int) -> Column:
    """Build a lookup table from syndrome to all XOR masks of at most ``max_flips`` set bits that yield a codeword."""
    masks_by_syndrome: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(max_flips + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            masks_by_syndrome[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    arrays_sql = ", ".join(f"array({literals(masks)})" for masks in masks_by_syndrome)
    return F.expr(f"array({arrays_sql})")


def _assign_grid_cells(probes: DataFrame, cell_size: int) -> DataFrame:
    """Replicate each indexed fingerprint across one row of its anchor's grid, and each probe across one column."""
    grid_sizes = probes.groupBy("anchor").agg(
        F.ceil(F.count_if("home") / cell_size).alias("rows"),
        F.ceil(F.count("*") / cell_size).alias("columns"),
    )
    n_rows = F.greatest("rows", F.lit(1))
    n_cols = F.greatest("columns", F.lit(1))
    row_salt, col_salt = (
        F.pmod(F.xxhash64("fingerprint", F.lit(n)), size)
        for n, size in enumerate((n_rows, n_cols))
    )
    is_indexed = F.col("resides")
    replica_index = F.col("step")
    return (
        lookup_join(probes, grid_sizes.filter(F.col("columns") > 1), ["anchor"])
        .withColumn(
            "resides",
            F.explode(
                F.when(F.col("home"), F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(F.lit(0), F.when(is_indexed, n_cols).otherwise(n_rows) - 1)
            ),
        )
        .select(
            "anchor",
            F.when(is_indexed, row_salt).otherwise(replica_index).alias("row"),
            F.when(is_indexed, replica_index).otherwise(col_salt).alias("column"),
            "resides",
            "fingerprint",
        )
    )


def _compare_within_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find near-duplicate pairs in each cell and reduce them to star graphs before emitting them from the task."""
    edges, n_buffered = [], 0
    for batch in batches:
        for cell in zip(batch["residents"], batch["visitors"]):
            indexed, probes = (side.values.to_numpy() for side in cell)
            distances = np.bitwise_count((indexed[:, None] ^ probes).view(np.uint64))
            indexed_positions, probe_positions = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(indexed_positions):
                edges.append(
                    np.stack([indexed[indexed_positions], probes[probe_positions]])
                )
                n_buffered += len(indexed_positions)
            if n_buffered >= _MAX_BUFFERED_EDGES:
                yield _to_star_edge_batch(edges)
                edges, n_buffered = [], 0
    if edges:
        yield _to_star_edge_batch(edges)


def _to_star_edge_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(spanning_stars(*np.concatenate(edges, axis=1))), names=["node", "parent"]
    )
