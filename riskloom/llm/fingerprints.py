"""Document fingerprinting with closed syncmers, using only Spark's built-in functions.

A k-mer is a sequence of ``k`` consecutive bytes of UTF-8 text. It is a closed syncmer if its s-mer
(substring of ``s`` bytes) with the smallest hash is its first or its last. Selection depends only on
the k-mer, so a passage has the same anchors in any document. About 2 in ``k - s + 1`` k-mers
are anchors, and any ``2k - s - 1`` consecutive bytes contain at least one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import PassthroughColumns, row_hash
from riskloom.operators.joins import lookup_join
from riskloom.runtime.scratch import materialize_as_table

# Each text is split into overlapping chunks (strips), and one expression hashes all s-mers of a strip.
# Unlike a lambda over all positions, this supports codegen. More s-mers per strip would
# make the generated method too large for the JVM to compile.
_SUBSTRINGS_PER_STRIP = 64


@dataclass(frozen=True)
class SyncmerScheme:
    """Syncmer parameters: the anchor length ``k`` and the s-mer length ``s`` used to select anchors, in bytes."""

    k: int = 30
    s: int = 8

    def __post_init__(self) -> None:
        if self.s < 1 or not 3 <= self.k - self.s <= _SUBSTRINGS_PER_STRIP // 2:
            raise ValueError(
                f"s must be positive, and k - s between 3 and {_SUBSTRINGS_PER_STRIP // 2}"
            )


def fingerprint_texts(
    docs: DataFrame,
    scheme: SyncmerScheme = SyncmerScheme(),
    clustered_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each row's ``text`` with its ``anchors`` and ``fingerprint``.

    ``anchors`` lists the byte ``position`` and the ``hash`` of every closed syncmer, in text order.
    ``fingerprint`` is the sorted set of those hashes. A text too short to contain a syncmer is hashed as
    a single anchor, so it only matches identical text. Null is treated as empty. If several s-mers tie for
    the smallest hash, the k-mer is selected when its first or last s-mer is among them. Every input row
    produces one output row, including duplicates and texts of any length. Other columns are preserved
    unless they share a name with an output column.

    Args:
        clustered_by: Columns by which ``docs`` is already partitioned. Setting this avoids the only shuffle.
    """
    passthrough = PassthroughColumns(docs, "text", *clustered_by)
    df = passthrough.rows
    if not clustered_by:
        df = df.withColumn("_cluster", row_hash(df)).repartition("_cluster")
        clustered_by = ["_cluster"]
    # Each text is exploded and re-aggregated within one task, so its row id need not be stable across retries.
    texts = df.select(
        F.monotonically_increasing_id().alias("_row"),
        *clustered_by,
        F.struct(
            F.xxhash64(_to_utf8_bytes("text")).alias("_whole"), *passthrough.names
        ).alias("_head"),
        "text",
    )
    # Keep each text's first k-mer even if it is not an anchor: only that row holds the passthrough columns.
    is_first_kmer = F.col("position") == 0
    aggregated = (
        _explode_kmers(texts, scheme)
        .filter(F.col("closed") | is_first_kmer)
        .select(
            "_row",
            *clustered_by,
            F.when(is_first_kmer, F.col("_head")).alias("_head"),
            F.when(F.col("closed"), F.struct("position", "hash")).alias("anchor"),
        )
        .groupBy("_row", *clustered_by)
        .agg(
            F.first("_head", ignorenulls=True).alias("_head"),
            F.sort_array(F.collect_list("anchor")).alias("found"),
        )
    )
    fallback_anchors = F.array(
        F.struct(F.lit(0).alias("position"), F.col("_head._whole").alias("hash"))
    )
    anchors = F.when(F.size("found") > 0, F.col("found")).otherwise(fallback_anchors)
    result = aggregated.select(*clustered_by, "_head.*", anchors.alias("anchors"))
    result = result.withColumn(
        "fingerprint", F.sort_array(F.array_distinct("anchors.hash"))
    )
    return passthrough.restore(result, ["anchors", "fingerprint"], without=["text"])


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 for identical texts, 0 if they share no anchor."""
    union_size = F.size(F.array_union(left, right))
    return (F.size(left) + F.size(right) - union_size) / union_size


def find_shared_passages(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme(), min_anchors: int = 3
) -> DataFrame:
    """Find the passages that each document shares with earlier documents.

    Each anchor is matched to its first occurrence only, so the result grows linearly with the corpus
    rather than quadratically with a passage's copies. Matches with the same relative offset form a passage.
    Rows with a null ``doc_id`` or ``text`` are ignored.

    Returns:
        ``doc_id``, its byte offsets ``start`` and ``stop``, ``source_id``, ``source_start`` and ``n_anchors``.
    """
    texts = docs.select("doc_id", "text").dropna()
    anchors = materialize_as_table(
        _explode_kmers(texts, scheme)
        .filter("closed")
        .select("doc_id", "position", "hash")
    )
    first_seen = anchors.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("source")
    )
    matches = lookup_join(anchors, first_seen, ["hash"], "inner").filter(
        F.col("source.doc_id") < F.col("doc_id")
    )
    shift = F.col("position") - F.col("source.position")
    return (
        matches.groupBy(
            "doc_id", F.col("source.doc_id").alias("source_id"), shift.alias("shift")
        )
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + scheme.k).alias("stop"),
            F.count_distinct("position").alias("n_anchors"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
        .withColumn("source_start", F.col("start") - F.col("shift"))
        .select("doc_id", "start", "stop", "source_id", "source_start", "n_anchors")
    )


def _to_utf8_bytes(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def _explode_kmers(texts: DataFrame, scheme: SyncmerScheme) -> DataFrame:
    """Explode ``text`` into one row per k-mer with its ``position``, ``hash`` and ``closed`` flag.

    A text shorter than ``k`` produces one row, with ``closed`` set to false.
    """
    k, s = scheme.k, scheme.s
    stride = _SUBSTRINGS_PER_STRIP - (k - s)
    other_cols = [name for name in texts.columns if name != "text"]
    last_start = F.greatest(F.length("_bytes") - k, F.lit(0))
    smer_hashes = F.array(
        *(
            F.xxhash64(F.substring("_strip", i + 1, s))
            for i in range(_SUBSTRINGS_PER_STRIP)
        )
    )
    strips = (
        texts.select(*other_cols, _to_utf8_bytes("text").alias("_bytes"))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
        )
        .select(
            *other_cols,
            "_start",
            F.substring("_bytes", F.col("_start") + 1, stride + k - 1).alias("_strip"),
        )
        .withColumn("_ranks", smer_hashes)
    )
    num_kmers = F.greatest(F.length("_strip") - k + 1, F.lit(1))
    kmers = strips.select(
        "*", F.posexplode(F.slice("_ranks", 1, num_kmers)).alias("_at", "_first")
    )

    offset, smer_hashes = F.col("_at"), F.col("_ranks")
    min_boundary_hash = F.least("_first", F.get(smer_hashes, offset + (k - s)))
    is_closed = min_boundary_hash <= F.least(
        *(F.get(smer_hashes, offset + i) for i in range(1, k - s))
    )
    return kmers.select(
        *other_cols,
        (F.col("_start") + offset).alias("position"),
        F.xxhash64(F.substring("_strip", offset + 1, k)).alias("hash"),
        (is_closed & (F.length("_strip") >= k)).alias("closed"),
    )
