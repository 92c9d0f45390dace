"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents.parquet`` and ``labels.parquet``. Every stage takes the session,
the previous stage's output, and that folder. All stages but the last preserve their input columns,
regardless of name. Each handles nulls in any column, duplicate rows and texts of any length, and
returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import PassthroughColumns
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.quality import drop_low_quality, train_quality_model
from riskloom.llm.queries import in_fold, packing_manifest, read_table
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.runtime.scratch import materialize_as_table
from riskloom.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and blank texts.

    The classifier is trained on the same labels as the quality report, so the report's holdout metrics
    apply. With no labels, every text containing a word is kept. Duplicate rows are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return drop_low_quality(docs, train_quality_model(docs, labels))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id. Null is treated as empty.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by a SimHash Hamming distance of at most 3.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word passages that occurred earlier, and update ``n_chars`` for the affected documents.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    has_n_chars = "n_chars" in docs.columns
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    deduped = remove_repeated_passages(passthrough.rows, window=20).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if has_n_chars:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")),
        )
    return passthrough.restore(deduped, [])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence. Null is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each output as Parquet in the shared scratch space for the next to read."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_as_table(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
