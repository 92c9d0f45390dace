"""Topic modelling of complaint narratives, using latent Dirichlet allocation on hashed terms."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import literals
from riskloom.models.allocation import ThemeAllocation, fit_lda
from riskloom.operators.complaints import counted_complaints, with_month_received
from riskloom.operators.conform import add_missing_columns, fill_nulls_with_unknown
from riskloom.runtime.scratch import materialize

# Feature hashing bounds the model size without dropping any words.
_NUM_HASH_FEATURES = 1 << 16

# Prior count per hash bucket and topic. Kept small so the many empty buckets do not outweigh observed words.
_TOPIC_WORD_PRIOR = 0.005

# Words in more than this fraction of narratives are too common to indicate a topic and become stop words.
_MAX_WORD_SHARE = 0.15

# Placeholders that publishers use to redact names, dates and account numbers.
_REDACTION_TOKENS = ("xxx", "xxxx", "xxxxx")

_TERMS_PER_TOPIC = 8

# Each optimiser iteration is a full pass over the narratives.
_NUM_ITERATIONS = 20

_EMPTY_TOPIC_COLUMNS = {"weights": "array<double>", "theme_names": "array<string>"}


def narratives(complaints: DataFrame) -> DataFrame:
    """Return the complaints that have a narrative, including those with no id or date."""
    conformed_df = add_missing_columns(
        complaints, {"complaint_narrative": "string", "product": "string"}
    )
    narratives_df = conformed_df.filter("complaint_narrative IS NOT NULL")
    return narratives_df.select(
        "complaint_id", "date_received", "product", "complaint_narrative"
    )


def fit_topic_model(
    narratives_df: DataFrame, themes: int = 8, max_word_share: float = _MAX_WORD_SHARE
) -> PipelineModel:
    """Fit a topic model on all narratives. The model adds ``theme_weights`` and ``theme_names`` columns.

    If no words remain after stop word removal, the model has no topics and adds neither column.
    """
    tokeniser = RegexTokenizer(
        inputCol="complaint_narrative",
        outputCol="words",
        pattern=r"\p{L}{3,}",
        gaps=False,
    )
    tokens_df = tokeniser.transform(narratives_df)
    doc_frequencies = materialize(
        tokens_df.selectExpr("explode(array_distinct(words)) AS word")
        .groupBy("word")
        .count()
    )
    # Safe to collect: the row count is at most the mean distinct words per narrative divided by max_word_share.
    frequent_words = [
        row.word
        for row in doc_frequencies.filter(
            F.col("count") > max_word_share * narratives_df.count()
        ).collect()
    ]
    stop_words = sorted(
        {
            *StopWordsRemover.loadDefaultStopWords("english"),
            *_REDACTION_TOKENS,
            *frequent_words,
        }
    )
    vocabulary = doc_frequencies.filter(f"word NOT IN ({literals(stop_words)})")
    if vocabulary.isEmpty():
        return PipelineModel([tokeniser])

    remover = StopWordsRemover(
        inputCol="words",
        outputCol="terms",
        stopWords=stop_words,
        caseSensitive=True,
        locale="en_US",
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="counts",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    lda_model = fit_lda(
        hasher.transform(remover.transform(tokens_df)),
        _NUM_HASH_FEATURES,
        themes,
        _NUM_ITERATIONS,
        _TOPIC_WORD_PRIOR,
    )
    topic_names = _build_topic_names(lda_model, hasher, vocabulary)
    names_stage = SQLTransformer(
        statement=f"SELECT *, array({literals(topic_names)}) AS theme_names FROM __THIS__"
    )
    return PipelineModel([tokeniser, remover, hasher, lda_model, names_stage])


def monthly_topic_shares(model: PipelineModel, narratives_df: DataFrame) -> DataFrame:
    """Return each topic's mean weight and dominant-topic count over reportable narratives, by month and product.

    Narratives with only stop words are included in the narrative count but excluded from the shares.
    """
    scored_df = model.transform(
        fill_nulls_with_unknown(
            with_month_received(counted_complaints(narratives_df)), "product"
        )
    )
    if "theme_weights" in scored_df.columns:
        scored_df = scored_df.withColumn(
            "weights", vector_to_array(F.col("theme_weights"))
        )
    return (
        add_missing_columns(scored_df, _EMPTY_TOPIC_COLUMNS)
        .selectExpr("*", "posexplode_outer(weights) AS (theme_id, weight)")
        .groupBy(
            "month_start",
            "product",
            "theme_id",
            F.expr("theme_names[theme_id] AS theme_terms"),
        )
        .agg(
            F.expr("count(*) AS narratives"),
            F.expr(
                "count_if(weight > 0 AND weight = array_max(weights)) AS leading_narratives"
            ),
            F.expr("avg(IF(array_max(weights) > 0, weight, NULL)) AS theme_share"),
        )
        .filter("theme_id IS NOT NULL")
    )


def _build_topic_names(
    lda_model: ThemeAllocation, hasher: HashingTF, vocabulary: DataFrame
) -> list[str]:
    """Name each topic using the most frequent word in each of its top hash buckets."""
    top_term_ids = (-lda_model.topics.T).argsort()[:, :_TERMS_PER_TOPIC].tolist()
    hashed_df = hasher.transform(vocabulary.withColumn("terms", F.array("word")))
    top_terms_df = hashed_df.withColumn(
        "slot", F.unwrap_udt("counts")["indices"][0]
    ).filter(F.col("slot").isin(sum(top_term_ids, [])))
    word_by_id = dict(
        top_terms_df.groupBy("slot")
        .agg(F.max_by("word", F.struct("count", "word")))
        .collect()
    )
    return [
        " ".join(word_by_id[term_id] for term_id in term_ids if term_id in word_by_id)
        for term_ids in top_term_ids
    ]
