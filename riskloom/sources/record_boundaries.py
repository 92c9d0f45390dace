"""Detect record boundaries in large CSV files, processing blocks in parallel.

A task cannot know whether its block starts inside a quoted field, so each line is parsed from both quote
states. If the end state is the same, the line resets the state (``settles``); otherwise it preserves or
flips it. The state at any point is then the parity of the flips since the last reset. A whole block's
state transition has the same form, so one rule gives the starting state of both blocks and lines.

After a reset, the state no longer depends on other blocks. The reading task merges those records
map-side, so only the few unresolved (``loose``) lines around them are ever shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.csv import ends_in_quotes
from riskloom.operators.conform import union_all
from riskloom.operators.joins import lookup_join
from riskloom.runtime.limits import MAX_RECORD_BYTES
from riskloom.runtime.scratch import materialize, materialize_as_table
from riskloom.runtime.shipping import ship_library
from riskloom.sources.file_order import FILE_PATH

NON_EMPTY_LINE_SQL = r"line NOT IN ('', '\r')"

_BLOCK_KEYS = ["file_path", "block"]
_RECORD_TEXT_SQL = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


def read_lines(
    spark: SparkSession, paths: Sequence[str], larger_than: int = 0
) -> DataFrame:
    """Read lines from files above a size. One task reads each ``block``, so ``sequence`` is consecutive within it."""
    return (
        spark.read.text(list(paths), lineSep="\n")
        .filter(f"_metadata.file_size > {larger_than}")
        .selectExpr(
            FILE_PATH,
            "_metadata.file_block_start AS block",
            "_metadata.file_block_start + _metadata.file_block_length AS block_end",
            "monotonically_increasing_id() AS sequence",
            "value AS line",
        )
    )


class RecordBoundaries:
    """Assembles CSV records from the lines returned by :func:`read_lines`.

    A file is ``unclosed`` if a quote is still open at EOF or stays open beyond the maximum record
    size. Each of its lines is then treated as a separate record so that it can be quarantined.
    """

    def __init__(self, lines_df: DataFrame) -> None:
        end_if_unquoted, end_if_quoted = (
            ends_in_quotes(F.col("line"), starts_in_quotes)
            for starts_in_quotes in (False, True)
        )
        transitions_df = lines_df.withColumns(
            {
                "flip": end_if_unquoted.cast("int"),
                "settles": end_if_unquoted == end_if_quoted,
            }
        )
        transitions_df = transitions_df.withColumn(
            "has_text", F.expr(NON_EMPTY_LINE_SQL)
        )
        ship_library(lines_df.sparkSession)
        columns = [
            *transitions_df.dtypes,
            ("n_lines", "bigint"),
            ("loose", "boolean"),
            ("joined", "string"),
        ]
        merged_df = transitions_df.mapInArrow(
            _merge_complete_record_lines,
            ", ".join(f"{name} {dtype}" for name, dtype in columns),
        )
        # Materialize because a rescan could split the files differently, depending on the available executors.
        self._lines = materialize_as_table(merged_df, compression="zstd")

    def headers(self) -> DataFrame:
        """Return each ``file_path`` with its nullable ``header_record`` and ``unclosed`` and ``has_records`` flags."""
        header_blocks_df = self._blocks.filter(
            "first_position <= header_position OR opened_at = header_position"
        )
        last_header_block = header_blocks_df.agg(F.zeroifnull(F.max("block"))).first()[
            0
        ]
        first_records_df = self._assembled(
            self._lines.filter(F.col("block") <= last_header_block)
        )
        headers_df = first_records_df.filter("position = header_position").selectExpr(
            "file_path", "record AS header_record"
        )
        files_df = self._blocks.groupBy("file_path", "unclosed").agg(
            F.expr("max(last_text + shift - header_position) AS later_lines")
        )
        has_records_sql = (
            r"later_lines > regexp_count(header_record, '\n') AS has_records"
        )
        file_headers_df = files_df.join(headers_df, "file_path", "left")
        return materialize(
            file_headers_df.selectExpr(
                "file_path", "unclosed", "header_record", has_records_sql
            )
        )

    def records(self) -> DataFrame:
        """Return ``file_path``, ``position`` and ``record`` for all records after the headers."""
        assembled_df = (
            self._assembled(self._lines)
            .filter("position > header_position")
            .drop("header_position")
        )
        return assembled_df.unionByName(self._settled_records())

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per-block metadata with the file-level context needed to parse each block's lines."""
        block_states_df = self._entered_blocks()
        transitions_df = self._lines.filter("flip = 1 OR settles").select(
            *_BLOCK_KEYS, "sequence", "flip", "settles"
        )
        starts_by_block = (
            _with_line_parse_state(
                lookup_join(transitions_df, block_states_df, _BLOCK_KEYS)
            )
            .filter("opens")
            .groupBy(*_BLOCK_KEYS)
        )
        last_starts_df = starts_by_block.agg(
            F.max(F.struct("position", "block_end")).alias("last_opening")
        )

        file_window = Window.partitionBy("file_path")
        record_start = F.when(
            F.col("enters_quoted"),
            F.max("last_opening").over(
                _preceding_rows_window(file_window.orderBy("block"))
            ),
        )
        is_oversized = F.col("block") - record_start["block_end"] > MAX_RECORD_BYTES.of(
            block_states_df.sparkSession
        )
        blocks_df = block_states_df.join(
            last_starts_df, _BLOCK_KEYS, "left"
        ).withColumns({"opened_at": record_start["position"], "long": is_oversized})
        is_unclosed = F.col("unclosed") | F.bool_or(
            F.col("long").eqNullSafe(True)
        ).over(file_window)
        return materialize(
            blocks_df.withColumn("unclosed", is_unclosed).drop(
                "last_opening", "long", "block_end"
            )
        )

    def _entered_blocks(self) -> DataFrame:
        """Aggregate each block's state transition, then propagate the quote state and line count across blocks."""
        last_resets_df = (
            self._lines.filter("settles")
            .groupBy(*_BLOCK_KEYS)
            .agg(F.max("sequence").alias("last_settled"))
        )
        lines_by_block = lookup_join(self._lines, last_resets_df, _BLOCK_KEYS).groupBy(
            *_BLOCK_KEYS, "block_end"
        )
        blocks_df = lines_by_block.agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("min(sequence) AS first_sequence"),
            F.expr("min(IF(has_text, sequence, NULL)) AS first_text"),
            F.expr("max(IF(has_text, sequence, NULL)) AS last_text"),
            F.expr("max(flip) = 1 AS may_open"),
            F.expr("bool_or(settles) AS settles"),
            F.expr("sum(IF(sequence < last_settled, 0, flip)) % 2 AS flip"),
        )
        file_window = Window.partitionBy("file_path")
        ordered_window = file_window.orderBy("block")
        first_position = F.zeroifnull(
            F.sum("n_lines").over(_preceding_rows_window(ordered_window))
        )
        positioned_df = _with_starting_quote_state(
            blocks_df, "enters_quoted", ordered_window, F.lit(False)
        ).withColumns(
            {
                "first_position": first_position,
                "shift": first_position - F.col("first_sequence"),
            }
        )
        ends_quoted = F.expr("(flip = 1) != (enters_quoted AND NOT settles)")
        block_states_df = positioned_df.withColumns(
            {
                "header_position": F.min(F.col("first_text") + F.col("shift")).over(
                    file_window
                ),
                "unclosed": F.max_by(ends_quoted, "block").over(file_window),
            }
        )
        return materialize(
            block_states_df.drop(
                "n_lines", "first_sequence", "first_text", "settles", "flip"
            )
        )

    def _settled_records(self) -> DataFrame:
        """Return the records that were merged map-side. Each follows another record, so none is a header."""
        parts_sql = r"IF(unclosed AND n_lines > 1, split(joined, '\n'), array(joined))"
        return (
            lookup_join(self._lines.filter("NOT loose"), self._blocks, _BLOCK_KEYS)
            .selectExpr(
                "file_path",
                "sequence + shift AS start",
                f"posexplode({parts_sql}) AS (place, line)",
            )
            .filter(NON_EMPTY_LINE_SQL)
            .selectExpr(
                "file_path",
                "start + place AS position",
                f"{_RECORD_TEXT_SQL} AS record",
            )
        )

    def _assembled(self, lines_df: DataFrame) -> DataFrame:
        """Assemble unresolved lines into records, shuffling only blocks that may hold part of a multi-line record."""
        unresolved_df = lookup_join(lines_df.filter("loose"), self._blocks, _BLOCK_KEYS)
        positioned_df = unresolved_df.withColumn("position", F.expr("sequence + shift"))
        is_line_delimited = F.expr("unclosed OR NOT (enters_quoted OR may_open)")
        line_states_df = _with_line_parse_state(
            positioned_df.filter(~is_line_delimited)
        )
        block_window = (
            Window.partitionBy(*_BLOCK_KEYS)
            .orderBy("sequence")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        record_start = F.coalesce(
            F.max(F.when(F.col("opens"), F.col("position"))).over(block_window),
            "opened_at",
        )
        multiline_df = (
            line_states_df.filter("quoted OR opens")
            .withColumn("start", record_start)
            .groupBy("file_path", "header_position", "start")
            .agg(
                F.expr(
                    r"array_join(sort_array(collect_list(struct(position, line))).line, '\n') AS line"
                )
            )
        )
        columns = ("file_path", "header_position", "position", "line")
        single_line_dfs = (
            positioned_df.filter(is_line_delimited),
            line_states_df.filter("NOT (quoted OR opens)"),
        )
        records_df = union_all(
            [
                multiline_df.toDF(*columns),
                *(df.filter("has_text").select(*columns) for df in single_line_dfs),
            ]
        )
        return records_df.selectExpr(*columns[:-1], f"{_RECORD_TEXT_SQL} AS record")


def _merge_complete_record_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the ``n_lines`` between two unambiguous record ends into one row, with their text in ``joined``.

    A merged row starts and ends outside quotes, so it does not affect the quote state. Other lines stay ``loose``.
    """
    for batch in filter(len, batches):
        block, flip, is_reset = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("block", "flip", "settles")
        )
        is_new_file = pc.not_equal(
            batch["file_path"][1:], batch["file_path"][:-1]
        ).to_numpy(zero_copy_only=False)
        block_bounds = [
            0,
            *(np.flatnonzero(is_new_file | (block[1:] != block[:-1])) + 1),
            len(batch),
        ]
        is_unresolved, is_row_start = np.ones((2, len(batch)), bool)
        for start, stop in zip(block_bounds, block_bounds[1:]):
            if len(
                ends := start
                + _find_unambiguous_record_ends(flip[start:stop], is_reset[start:stop])
            ):
                is_unresolved[ends[0] : ends[-1]] = is_row_start[ends[0] : ends[-1]] = (
                    False
                )
                is_row_start[ends[:-1]] = True

        starts = np.flatnonzero(is_row_start)
        offsets = np.append(starts, len(batch))
        is_unresolved = is_unresolved[starts]
        merged_text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["line"]),
            pa.scalar("\n", batch["line"].type),
        )
        overrides = {
            "line": pc.if_else(is_unresolved, merged_text, None),
            "flip": flip[starts] * is_unresolved,
            "settles": is_reset[starts] & is_unresolved,
        }
        columns = {
            name: overrides[name] if name in overrides else batch[name].take(starts)
            for name in batch.column_names
        }
        new_columns = {
            "n_lines": np.diff(offsets),
            "loose": is_unresolved,
            "joined": pc.if_else(is_unresolved, None, merged_text),
        }
        yield pa.record_batch(columns | new_columns)


def _find_unambiguous_record_ends(flip: np.ndarray, is_reset: np.ndarray) -> np.ndarray:
    """Return the exclusive line offsets at which a record ends regardless of the initial quote state."""
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(flip)), -1))
    flip_counts = np.cumsum(flip)
    return (
        np.flatnonzero(
            (last_reset >= 0)
            & ((flip_counts - (flip_counts - flip)[last_reset]) % 2 == 0)
        )
        + 1
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_starting_quote_state(
    df: DataFrame, output_column: str, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Flag whether each row (a line or a block with ``flip`` and ``settles``) starts inside quotes."""
    flip_counts_df = df.withColumn(
        "flips", F.zeroifnull(F.sum("flip").over(_preceding_rows_window(window)))
    )
    flips_before_reset = F.max(F.when(F.col("settles"), F.col("flips"))).over(
        _preceding_rows_window(window)
    )
    starts_quoted = (
        F.col("flips") - F.coalesce(flips_before_reset, -initial_state.cast("int"))
    ) % 2 == 1
    return flip_counts_df.withColumn(output_column, starts_quoted).drop("flips")


def _with_line_parse_state(lines_df: DataFrame) -> DataFrame:
    """Add ``quoted`` (starts inside quotes), ``opens`` (starts a multi-line record) and ``position`` to each line."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("sequence")
    line_states_df = _with_starting_quote_state(
        lines_df, "quoted", block_window, F.col("enters_quoted")
    )
    return line_states_df.withColumns(
        {
            "opens": F.expr("NOT quoted AND flip = 1"),
            "position": F.expr("sequence + shift"),
        }
    )
