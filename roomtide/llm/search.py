"""Exact top-k BM25 search over a sharded inverted index.

Every shard uses corpus-wide document frequencies and mean document length, so scores are comparable
across shards and merging the per-shard top hits gives the exact global top k.

Shards are searched in waves of increasing size. A query's k-th best score so far is its threshold for
the next wave, which therefore prunes more and returns few hits. The index is never shuffled. Each task
reads about one shard and streams the queries in batches from a shared directory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    log1p,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from roomtide.llm.arrays import pack_arrays, run_offsets, unpack
from roomtide.llm.block_max import ShardSearcher
from roomtide.llm.tasks import (
    Batches,
    Columns,
    resolve_arrow_path,
    iter_chunks,
    map_batches,
    map_chunks,
    workspace,
)
from roomtide.llm.words import split_terms, sanitize_text
from roomtide.operators.skew import skew_aware_aggregate
from roomtide.session import configured
from roomtide.sources.storage import (
    TempTables,
    get_qualified_uri,
    materialize,
    new_temp_path,
    save_table,
)

# A shard is flushed once it reaches this many postings or documents, which bounds task memory.
SHARD_POSTINGS = 3_500_000
SHARD_DOCS = 32_768
QUERIES_PER_BLOCK = 512
# Every query runs against every shard, so input partitions are much smaller than for a regular scan.
TASK_BYTES = 8 << 20
# Factor by which the cumulative number of searched index partitions grows with each wave.
WAVE_GROWTH = 8
# Scores are summed as integer multiples of this unit.
SCORE_UNIT = 2.0**-32

_SHARD_SCHEMA = (
    "doc_count long, total_length long, terms array<long>, counts array<int>,"
    " doc_ids binary, lengths binary, docs binary, frequencies binary"
)
_HIT_SCHEMA = "query_id long, doc_id long, points double"
_MAX_RECORDS_PER_FILE_CONF = "spark.sql.files.maxRecordsPerFile"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class Bm25:
    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_frequency: Column, doc_count: int) -> Column:
        return log1p((doc_count - doc_frequency + 0.5) / (doc_frequency + 0.5))

    def impacts(
        self, frequencies: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return frequencies * (self.k1 + 1) / (frequencies + length_norm)


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index stored as one row and one file per shard. Terms are lowercased alphanumeric runs."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        text_column="text",
        id_column="doc_id",
    ) -> "SearchIndex":
        """Index the full text of every row with an integer ID, writing to ``path`` or a temp directory.

        A null text is an empty document: it counts in the statistics but matches nothing. Duplicate
        rows are separate documents. Other columns are ignored, and empty input gives an empty index.
        """
        texts = _select_texts(docs, id_column, text_column)
        shards = map_batches(texts, _build_shards, _SHARD_SCHEMA)
        path = path or new_temp_path(docs.sparkSession, "search-index")
        with configured(docs.sparkSession, _MAX_RECORDS_PER_FILE_CONF, 1):
            return cls(
                save_table(shards.withColumn("part", spark_partition_id()), path)
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SearchIndex":
        return cls(spark.read.parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        text_column: str = "text",
        id_column: str = "query_id",
    ) -> DataFrame:
        """Return the top k documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        A query is the set of distinct terms in its text, with no length limit. Rows that share an ID
        form one query, and rows with a null ID are dropped. A hit must contain at least one query
        term, so a null or empty query returns no rows. Ties go to the smaller document ID.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = self.shards.sparkSession
        aggregates = (
            count("*"),
            F.sum("doc_count"),
            F.sum("total_length"),
            F.max("part"),
        )
        index_stats = self.shards.agg(*map(zeroifnull, aggregates)).first()
        shard_count, doc_count, total_length, max_partition_id = index_stats
        mean_length = max(total_length, 1) / max(doc_count, 1)
        # The first wave has no thresholds to prune with, so limit it to about one shard per core.
        cores = spark.sparkContext.defaultParallelism
        first_wave_size = max(1, cores * (max_partition_id + 1) // max(shard_count, 1))

        with workspace(spark, "search") as scratch:
            query_texts = _select_texts(queries, id_column, text_column)
            weighted_queries = scratch.add(
                self._weigh_terms(query_texts, bm25, doc_count)
            )
            top_hits, start, stop = None, 0, first_wave_size
            while start <= max_partition_id:
                with TempTables(spark, "queries") as wave_tables:
                    query_folder = wave_tables.folder()
                    _with_thresholds(weighted_queries, top_hits, k).write.parquet(
                        query_folder
                    )
                    search_fn = partial(
                        _search_shards,
                        get_qualified_uri(spark, query_folder),
                        bm25,
                        mean_length,
                        k,
                    )
                    wave_shards = self.shards.where(
                        col("part").between(start, stop - 1)
                    )
                    hits = map_batches(wave_shards, search_fn, _HIT_SCHEMA)
                    hits = (
                        hits if top_hits is None else hits.union(top_hits.drop("rank"))
                    )
                    with configured(spark, _MAX_PARTITION_BYTES_CONF, TASK_BYTES):
                        top_hits = scratch.add(_top_k_hits(hits, k))
                start, stop = stop, stop * WAVE_GROWTH
            score = (col("points") * SCORE_UNIT).alias("score")
            return materialize(
                top_hits.select("query_id", "rank", "doc_id", score), "hits"
            )

    def _weigh_terms(self, queries: DataFrame, bm25: Bm25, doc_count: int) -> DataFrame:
        """Return one row per query with its ``terms`` found in the index and their IDF ``weights``."""
        doc_frequencies = self.shards.select(
            inline(arrays_zip("terms", "counts"))
        ).toDF("term", "count")
        weight = bm25.idf(F.sum("count"), doc_count) / SCORE_UNIT
        return (
            map_chunks(queries, _extract_query_terms, "query_id long, term long")
            .join(
                skew_aware_aggregate(doc_frequencies, ["term"], weight.alias("weight")),
                "term",
            )
            .groupBy("query_id")
            .agg(collect_set(struct("term", "weight")).alias("both"))
            .select("query_id", "both.term", "both.weight")
            .toDF("query_id", "terms", "weights")
        )


def _select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = df.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "id", "text"
    )
    return texts.where(isnotnull("id"))


def _extract_query_terms(chunk: pa.RecordBatch) -> Columns:
    terms, _ = split_terms(chunk["text"]).distinct()
    query_ids = np.repeat(chunk["id"].to_numpy(), terms.lengths)
    return {"query_id": query_ids, "term": terms.hashes()[terms.codes]}


def _with_thresholds(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    if top_hits is None:
        return queries.withColumn("threshold", lit(1.0))
    kth_hits = top_hits.where(col("rank") == k).select("query_id", "points")
    joined_df = queries.join(kth_hits, "query_id", "left")
    return joined_df.withColumn("threshold", coalesce("points", lit(1.0)))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("points"), "doc_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _build_shards(batches: Batches) -> Iterator[Columns]:
    buffer, doc_count, posting_count = [], 0, 0
    for chunk in iter_chunks(batches):
        words = split_terms(chunk["text"])
        terms, frequencies = words.distinct()
        doc_metadata = (chunk["id"].to_numpy().copy(), words.lengths, terms.lengths)
        buffer.append(
            (*doc_metadata, terms.hashes()[terms.codes], frequencies.astype(np.int32))
        )
        doc_count = doc_count + len(chunk)
        posting_count = posting_count + len(frequencies)
        if doc_count >= SHARD_DOCS or posting_count >= SHARD_POSTINGS:
            yield _build_inverted_index(*map(np.concatenate, zip(*buffer)))
            buffer, doc_count, posting_count = [], 0, 0
    if buffer:
        yield _build_inverted_index(*map(np.concatenate, zip(*buffer)))


def _build_inverted_index(doc_ids, lengths, term_counts, terms, frequencies) -> Columns:
    """Build one shard. Documents are numbered in length order so that scores within a block are similar."""
    length_order = np.argsort(lengths, kind="stable")
    local_doc_ids = np.repeat(np.argsort(length_order).astype(np.int32), term_counts)
    term_ids, vocabulary = pd.factorize(terms)
    posting_order = np.argsort(term_ids * len(doc_ids) + local_doc_ids)
    return {
        "doc_count": [len(doc_ids)],
        "total_length": [lengths.sum()],
        "terms": [vocabulary],
        "counts": [np.diff(run_offsets(term_ids[posting_order])).astype(np.int32)],
        "doc_ids": [pack_arrays(doc_ids[length_order])],
        "lengths": [pack_arrays(lengths[length_order])],
        "docs": [pack_arrays(local_doc_ids[posting_order])],
        "frequencies": [pack_arrays(frequencies[posting_order])],
    }


def _read_query_blocks(uri: str) -> Batches:
    file_system, folder = resolve_arrow_path(uri)
    for file_info in file_system.get_file_info(FileSelector(folder)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=file_system) as reader:
                yield from reader.iter_batches(QUERIES_PER_BLOCK, use_threads=False)


def _build_searcher(
    shard: pa.StructScalar, bm25: Bm25, mean_length: float
) -> ShardSearcher:
    doc_ids, lengths, local_doc_ids, frequencies = (
        unpack(shard[name].as_py())[0]
        for name in ("doc_ids", "lengths", "docs", "frequencies")
    )
    impacts = bm25.impacts(frequencies, (lengths / mean_length)[local_doc_ids])
    return ShardSearcher(
        doc_ids, shard["counts"].values.to_numpy(), local_doc_ids, impacts
    )


def _search_shards(
    query_folder: str, bm25: Bm25, mean_length: float, k: int, batches: Batches
) -> Iterator[Columns]:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        searcher = _build_searcher(shard, bm25, mean_length)
        vocabulary = pd.Index(shard["terms"].values.to_numpy())
        for query_batch in _read_query_blocks(query_folder):
            yield _search_block(searcher, vocabulary, query_batch, k)


def _search_block(
    searcher: ShardSearcher, vocabulary: pd.Index, queries: pa.RecordBatch, k: int
) -> Columns:
    term_ids = vocabulary.get_indexer(queries["terms"].flatten().to_numpy())
    matched_idx = np.flatnonzero(term_ids >= 0)
    term_ids = term_ids[matched_idx]
    weights = queries["weights"].flatten().to_numpy()[matched_idx]
    offsets = np.searchsorted(matched_idx, queries["terms"].offsets.to_numpy())
    thresholds = queries["threshold"].to_pylist()
    doc_ids, scores = zip(
        *searcher.top_of_each(term_ids, weights, offsets, k, thresholds)
    )
    return {
        "query_id": np.repeat(queries["query_id"].to_numpy(), list(map(len, doc_ids))),
        "doc_id": np.concatenate(doc_ids),
        "points": np.concatenate(scores),
    }
