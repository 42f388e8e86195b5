"""Transform raw documents into token ids for a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of tables used to fit any models. All stages except the last preserve
the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from roomtide.llm import queries
from roomtide.llm.language_id import LanguageIdentifier
from roomtide.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_quality,
    explode_epochs,
)
from roomtide.llm.rows import unwrap_rows, wrap_rows
from roomtide.llm.tasks import limit_batch_bytes
from roomtide.llm.text_dedup import drop_near_duplicates
from roomtide.llm.tokenization import encode_texts
from roomtide.llm.words import word_count
from roomtide.sources.storage import TempTables

# An executor running all stages has less memory headroom than one running a single operator.
BATCH_BYTES = 1 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not identified as a corpus language.

    Each row is classified on its full text only, so duplicate rows get the same result.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return LanguageIdentifier.fit(
        queries.read_corpus_table(spark, sf_dir)
    ).keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Null and empty texts are kept.

    Each row is classified on its full text only, so duplicate rows get the same result.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return queries.fit_toxicity(spark, sf_dir).keep_harmless(
        docs, ["toxic"], queries.TOXIC_FROM
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar.

    Keeps one row per group, with the smallest id. Rows with no id or no words are also kept.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that each source reaches its target share of words.

    Null is treated as its own source, null text has zero words, and duplicates count separately.
    """
    wrapped_df = wrap_rows(docs, doc_id=col("doc_id"), source=col("source"))
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    size = word_count("row.text")
    quality = prose_quality("row.text")
    return unwrap_rows(
        explode_epochs(
            mix_sources(wrapped_df, weights, size, quality, queries.MIX_SHARE)
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text and hash the decoded text. Null text yields no tokens."""
    limit_batch_bytes(spark, BATCH_BYTES)
    return encode_texts(docs, queries.tokenizer_file(), with_decoded=True).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    temp_tables = TempTables(spark, "corpus")
    for _, stage in STAGES:
        docs = temp_tables.replace(stage(spark, docs, sf_dir))
    return docs
