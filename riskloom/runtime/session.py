"""Spark session creation and temporary config overrides."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds for wide
# cleaned tables. This limit makes Spark fall back to smaller methods, which run much faster.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# The settings below are performance tuning only and do not affect results.
_START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = CODEGEN_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"
}

_lock = Lock()
_override_ref_counts: Counter[tuple[int, str]] = Counter()
_original_conf_values: dict[tuple[int, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, leave ``master`` unset; submitted SQL settings are preserved."""
    builder = SparkSession.builder.appName("riskloom").config(
        map=_START_UP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the original values on exit.

    Blocks may overlap across threads; each setting is reference-counted and restored when the last block exits.
    """
    try:
        with _lock:
            for key in settings:
                _original_conf_values.setdefault(
                    (id(spark), key), spark.conf.get(key, None)
                )
                _override_ref_counts[id(spark), key] += 1
            for key, value in settings.items():
                spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            for key in settings:
                _override_ref_counts[id(spark), key] -= 1
                if not _override_ref_counts[id(spark), key]:
                    _restore_conf(
                        spark, key, _original_conf_values.pop((id(spark), key))
                    )


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
