"""Assign ids to a scan's input files: sequential ids for ordering rows, or stable ids based on file names."""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row's source file path without the URI scheme and leading slashes, which Spark formats inconsistently.
FILE_PATH = (
    "trim(LEADING '/' FROM substring_index(_metadata.file_path, ':/', -1)) AS file_path"
)

_ROWS_PER_FILE = 1 << 40


def numbered_files(scan: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``file_path`` for all input files, including empty ones, in path order."""
    paths = sorted(
        (uri.rpartition(":/")[2].lstrip("/") for uri in scan.inputFiles()), key=unquote
    )
    columns = {
        "file_id": pa.array(range(1, len(paths) + 1), pa.int64()),
        "file_name": pa.array(
            [unquote(path.rpartition("/")[2]) for path in paths], pa.string()
        ),
        "file_path": pa.array(paths, pa.string()),
    }
    return scan.sparkSession.createDataFrame(pa.table(columns))


def named_files(scan: DataFrame, location: str) -> DataFrame:
    """List files like :func:`numbered_files`, but with ids that stay stable as other files arrive.

    The id is a hash of the file name and any directories matched by wildcards in ``location``.
    """
    glob_match = re.search(r"[*?\[{].*", location.rstrip("/"))
    depth = glob_match[0].count("/") + 2 if glob_match else 1
    relative_path = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -depth), F.lit("+"), F.lit("%2B"))
    )
    return numbered_files(scan).withColumn("file_id", F.xxhash64(relative_path))


def row_order(position_column: str) -> Column:
    """Return a unique, non-consecutive sort key that orders rows by ``file_id``, then by position in the file."""
    return F.expr(f"(file_id - 1) * {_ROWS_PER_FILE} + {position_column} + 1")
