"""Jobs that run the corpus operators with production settings on a data directory's standard tables.

Each job takes ``(spark, data_dir)`` and reports on every row of its input table. The tables are
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from roomtide.llm.embedding_dedup import find_near_duplicate_vectors
from roomtide.llm.language_id import LanguageIdentifier
from roomtide.llm.language_model import PitmanYorModel
from roomtide.llm.minhash import MinHash
from roomtide.llm.mixing import assign_round_robin_weights, mix_sources, prose_quality
from roomtide.llm.search import SearchIndex
from roomtide.llm.sharding import assign_shards
from roomtide.llm.text_dedup import find_near_duplicate_groups
from roomtide.llm.tokenization import encode_texts
from roomtide.llm.toxicity import ToxicityChain
from roomtide.llm.web_archive import WebArchive, payload_digest
from roomtide.llm.words import word_count
from roomtide.sources.storage import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
# Size of the mix as a multiple of the corpus word count.
MIX_SHARE = 1.5
TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.5
# Documents whose ID is a multiple of this value are used as search queries.
QUERY_STEP = 50
SHARDS = 24
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the standard tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the two categories from ``labels``: junk, then toxic."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", col("quality") == 0
    )
    return ToxicityChain.fit(
        read_corpus_table(spark, data_dir), labels, ["junk", "toxic"]
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _fold_id(4) == 2
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir)
    doc_stats = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        prose_quality("text").alias("quality"),
    )
    mixed_df = mix_sources(
        doc_stats,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        "size",
        "quality",
        MIX_SHARE,
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "quality"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag and per-category probabilities for each document."""
    predictions = fit_toxicity(spark, data_dir).predict(
        read_corpus_table(spark, data_dir)
    )
    is_toxic = col("p_toxic") >= TOXIC_FROM
    return predictions.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_junk")


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, label_column="label")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir), tokenizer_file(), with_decoded=True
    )
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read each record back through the index and return its metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, out_dir or new_temp_path(spark, "web-archive"))
    return archive.fetch(pages, by_page_id=True).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def find_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for every 50th document, using its full text as the query."""
    docs = read_corpus_table(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_STEP == 0)
    return SearchIndex.build(docs).search(queries, id_column="doc_id")


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a tenth of them from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _fold_id(10) == 0
    model = PitmanYorModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by row count and stratifying by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        doc_metadata, SHARDS, shuffle_by=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=4)
    )


def _fold_id(count: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % count
