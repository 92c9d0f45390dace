"""Report queries that run the operators with production settings on the Parquet tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import WHITESPACE
from riskloom.llm.exact_dedup import mark_exact_duplicates
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.language_id import identify_languages, train_language_model
from riskloom.llm.packing import split_examples, assign_sequences, tokenize_documents
from riskloom.llm.quality import KEEP_THRESHOLD, score_quality, train_quality_model
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_passages

EXACT_DUPLICATES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM compared
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS place, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY content ORDER BY place, position) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY place ORDER BY position ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (place)
GROUP BY place, doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold_idx: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the given fold. Null IDs are not in any fold.

    The split uses CRC32 so that other tools can reproduce it.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_idx)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Returns each document's total and removed word counts and a hash of the remaining text.
    """
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")),
        f"[{WHITESPACE}]{{2,}}|[{WHITESPACE.strip(' ')}]",
        " ",
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(0, 5)
    scored_df = score_quality(
        docs,
        train_quality_model(
            docs, read_table(spark, folder, "labels").filter(~is_held_out)
        ),
    )
    predicted_label = (F.col("score") >= KEEP_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    marked_df = mark_exact_duplicates(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return marked_df.drop("text")


def sentence_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token IDs and decoded text."""
    return encode_pieces(read_table(spark, folder, "documents"), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; see :func:`packing_manifest`."""
    return packing_manifest(read_table(spark, folder, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence assignment. A checksum replaces the token IDs to avoid shuffling them."""
    pieces_df = split_examples(
        tokenize_documents(docs.select("doc_id", "text"))
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "loss_tokens",
    )
    return assign_sequences(pieces_df).drop("loss_tokens")
