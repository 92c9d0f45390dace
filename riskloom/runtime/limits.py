"""Size thresholds at which operators switch strategy. Each can be overridden in the session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class SizeLimit:
    """A size limit defined by a session config key and a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a lookup table that is broadcast in full.
MAX_BROADCAST_BYTES = SizeLimit("spark.riskloom.maxBroadcastBytes", 64 * _MEBIBYTE)

# Maximum number of rows ranked by a single task.
MAX_RANKED_ROWS_PER_TASK = SizeLimit("spark.riskloom.maxRankedRowsPerTask", 250_000)

# Maximum size of a CSV file that a single task loads into memory and parses.
MAX_WHOLE_FILE_BYTES = SizeLimit("spark.riskloom.maxWholeFileBytes", 16 * _MEBIBYTE)

# Maximum records per output CSV file. Fields may contain newlines, so these files are not splittable.
MAX_CSV_RECORDS_PER_FILE = SizeLimit("spark.riskloom.maxCsvRecordsPerFile", 100_000)

# Maximum output CSV file size, excluding its longest record. Tables with long records get fewer records per file.
MAX_CSV_BYTES_PER_FILE = SizeLimit("spark.riskloom.maxCsvBytesPerFile", 256 * _MEBIBYTE)

# A quoted field is treated as unterminated if the full blocks it spans exceed this size.
MAX_RECORD_BYTES = SizeLimit("spark.riskloom.maxRecordBytes", 256 * _MEBIBYTE)
