"""Near-duplicate text detection using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band and
compared in tiles of bounded size, in two passes:

1. In large buckets, each document is compared with a single leader. This takes linear time and
   connects most of a large near-duplicate cluster.
2. In all buckets, documents that are not yet connected are compared pairwise, each pair only in
   its first shared band. No match is therefore missed because of bucket size.

Each tile is first filtered on signatures alone. Texts are joined in only for the remaining
candidates, and each tile emits a spanning forest of its matches rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from roomtide.llm.arrays import concat_ranges, run_offsets, slices_by_size
from roomtide.llm.linking import (
    LEFT,
    RIGHT,
    WITHIN,
    find_component_roots,
    assign_tiles,
    with_component,
)
from roomtide.llm.minhash import MinHash
from roomtide.llm.rows import flag_possible_matches, unwrap_rows, wrap_rows
from roomtide.llm.tasks import Columns, map_chunks, map_groups, workspace
from roomtide.llm.words import sanitize_text
from roomtide.operators.skew import skew_aware_aggregate
from roomtide.sources.storage import TempTables, materialize

# Buckets with more documents than this go through the leader pass.
CROWDED = 8
# Target load per block (half a tile). A document's load is max(shingle count, MIN_LOAD).
BLOCK_LOAD = 500_000
MIN_LOAD = 2_000
PAIRS_AT_ONCE = 100_000

_ANY_BAND = -1
_PLACE = ["tile", "side", "band", "key", "component"]
_MEMBER_SCHEMA = "tile long, side int, band int, key long, component long, n_shingles long, signature binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_column="text",
    id_column="doc_id",
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in a connected component of similar documents, and that
    document is kept. Texts are split into words on ASCII whitespace, with A-Z lowercased. A text
    shorter than the shingle size forms a single shingle. Null or blank texts have no shingles and
    never match. Texts are compared without truncation, using 64-bit hashes of all their shingles,
    and the similarity threshold is inclusive.

    Rows with duplicate ids are all returned and share a component. Rows with a null id are not
    compared, get a null component and are kept. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    ).withColumn("key", xxhash64("id", "text"))
    schema = "id long, key long, digest binary, n_shingles long, signature binary"
    sketches = materialize(
        map_chunks(texts, partial(_compute_signatures, minhash), schema), "sketches"
    )
    valid_sketches = sketches.filter(isnotnull("id") & (col("n_shingles") > 0))

    with workspace(docs.sparkSession, "near-duplicates") as scratch:
        distinct = scratch.add(
            valid_sketches.groupBy("digest", "n_shingles", "signature").agg(
                F.min("id").alias("id"), min_by("key", "id").alias("key")
            )
        )
        members = scratch.add(_find_shared_buckets(distinct, minhash))
        find_edges = partial(_find_verified_edges, distinct, texts, minhash, scratch)
        leader_edges = find_edges(_leader_tiles(members))
        pairwise_edges = find_edges(
            _remaining_tiles(members, find_component_roots(leader_edges), scratch)
        )
        exact_edges = valid_sketches.select("digest", col("id").alias("a")).join(
            distinct.select("digest", col("id").alias("b")), "digest"
        )
        exact_edges = exact_edges.filter(col("a") != col("b")).drop("digest")
        roots = find_component_roots(
            scratch.add(exact_edges.union(leader_edges).union(pairwise_edges))
        )

    components = with_component(sketches.select("id", "n_shingles"), roots)
    return components.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_column="text",
    id_column="doc_id",
) -> DataFrame:
    """Return the original rows that ``find_near_duplicate_groups`` marks as kept.

    If several rows share a kept id, one with the lexicographically smallest text is retained. Only
    rows that might be dropped are shuffled.
    """
    id_counts = (
        find_near_duplicate_groups(docs, minhash, text_column, id_column)
        .filter(isnotnull(id_column))
        .groupBy(col(id_column).alias("id"), "kept")
        .count()
    )
    duplicates = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "duplicates"
    )
    rows = wrap_rows(docs, id=col(id_column).cast("long"))
    rows = flag_possible_matches(rows, "id", duplicates)
    text = coalesce(col("row")[text_column], lit(""))
    deduplicated = (
        rows.filter("maybe_listed")
        .join(duplicates.filter(~col("kept")), "id", "left_anti")
        .groupBy("id")
        .agg(min_by("row", text).alias("row"))
    )
    return unwrap_rows(rows.filter(~col("maybe_listed"))).union(
        unwrap_rows(deduplicated)
    )


def _compute_signatures(minhash: MinHash, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = minhash.shingle_sets(chunk["text"])
    return {
        "id": chunk["id"],
        "key": chunk["key"],
        "digest": [
            xxh3_128_digest(shingles[a:b].tobytes()) for a, b in pairwise(offsets)
        ],
        "n_shingles": np.diff(offsets),
        "signature": [row.tobytes() for row in minhash.signatures(shingles, offsets)],
    }


def _find_shared_buckets(distinct: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per document and LSH band, excluding single-document buckets."""
    band_size = minhash.band_size
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_size + 1, band_size))
        for band in range(minhash.bands)
    ]
    load = greatest("n_shingles", lit(MIN_LOAD)).alias("load")
    members = distinct.select(
        "id", "key", load, posexplode(array(*band_hashes)).alias("band", "bucket")
    )
    bucket_stats = skew_aware_aggregate(
        members,
        ["bucket"],
        count("*").alias("bucket_size"),
        F.sum("load").alias("bucket_load"),
        F.min("id").alias("leader_id"),
        min_by("key", "id").alias("leader_key"),
    )
    return members.join(bucket_stats.filter(col("bucket_size") > 1), "bucket")


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_LOAD)


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare one leader with a block of its followers.

    A document's leader is the smallest id across its buckets with more than ``CROWDED`` members.
    """
    block = pmod("key", _block_count(col("bucket_load"))).alias("block")
    followers = (
        members.filter((col("bucket_size") > CROWDED) & (col("id") > col("leader_id")))
        .groupBy("key", "id")
        .agg(F.min(struct("leader_id", "leader_key", block)).alias("choice"))
        .select("key", "id", "choice.*", xxhash64("choice").alias("tile"))
    )
    left = followers.select(
        "tile", lit(LEFT), lit(_ANY_BAND), "leader_key", "leader_id"
    )
    right = followers.select("tile", lit(RIGHT), lit(_ANY_BAND), "key", "id")
    return left.toDF(*_PLACE).distinct().union(right)


def _remaining_tiles(
    members: DataFrame, roots: DataFrame, scratch: TempTables
) -> DataFrame:
    """Build tiles for all pairs in a bucket, except those within its largest known component."""
    labeled = with_component(
        members.select("id", "key", "load", "band", "bucket"), roots
    )
    labeled = scratch.add(labeled.withColumnRenamed("component_id", "component"))
    component_loads = labeled.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = skew_aware_aggregate(
        component_loads,
        ["bucket"],
        F.sum("load").alias("bucket_load"),
        F.max(struct("load", "component")).alias("largest"),
    ).filter(col("bucket_load") > col("largest.load"))

    other_blocks = _block_count(col("bucket_load") - col("largest.load"))
    largest_blocks = _block_count(col("largest.load"))
    in_largest_component = col("component") == col("largest.component")
    block = when(in_largest_component, other_blocks + pmod("key", largest_blocks))
    block = block.otherwise(pmod("key", other_blocks))
    unresolved = labeled.join(bucket_stats, "bucket")
    return assign_tiles(
        unresolved, ["bucket"], block, other_blocks, other_blocks + largest_blocks
    )


def _find_verified_edges(
    distinct: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    scratch: TempTables,
    tiles: DataFrame,
) -> DataFrame:
    """Return enough verified edges to connect the similar documents within each tile."""
    sort_keys = ["tile", "side", "component", "key"]
    sketches = tiles.select(_PLACE).join(
        distinct.select("key", "n_shingles", "signature"), "key"
    )
    candidates = scratch.add(
        map_groups(
            sketches, sort_keys, partial(_filter_candidates, minhash), _MEMBER_SCHEMA
        )
    )
    candidate_texts = flag_possible_matches(
        texts.select("key", "text"), "key", candidates
    ).filter("maybe_listed")
    with_texts = candidates.join(
        candidate_texts.select("key", "text").distinct(), "key"
    )
    return scratch.add(
        map_groups(
            with_texts,
            sort_keys,
            partial(_verify_candidates, minhash),
            "a long, b long",
        )
    )


def _iter_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices of the pairs assigned to each tile that pass signature-based pruning."""
    tile, side, band, component, size = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "band", "component", "n_shingles")
    )
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(tiles), minhash.hashes)

    indices = np.arange(len(tiles))
    bounds = run_offsets(tile)
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    n_right = np.repeat(
        np.add.reduceat(side == RIGHT, bounds[:-1], dtype=int), np.diff(bounds)
    )
    starts = np.select(
        [side == WITHIN, side == LEFT], [indices + 1, tile_end - n_right], tile_end
    )
    n_pairs = tile_end - starts

    for span in slices_by_size(n_pairs, PAIRS_AT_ONCE):
        a = np.repeat(indices[span], n_pairs[span])
        b = concat_ranges(starts[span], n_pairs[span])
        is_candidate = (component[a] != component[b]) & minhash.sizes_allow(
            size[a], size[b]
        )
        a, b = a[is_candidate], b[is_candidate]
        unpruned = minhash.survivors(signatures, a, b)
        a, b = a[unpruned], b[unpruned]
        first_band = minhash.first_shared_band(signatures[a], signatures[b])
        is_assigned_band = (band[a] == _ANY_BAND) | (band[a] == first_band)
        yield a[is_assigned_band], b[is_assigned_band]


def _filter_candidates(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    is_candidate = np.zeros(len(tiles), bool)
    for a, b in _iter_candidate_pairs(minhash, tiles):
        is_candidate[a] = is_candidate[b] = True
    return dict(zip(tiles.column_names, tiles.filter(is_candidate).columns))


def _verify_candidates(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    """Compare full shingle sets, using union-find to skip pairs that are already connected."""
    shingles, offsets = minhash.shingle_sets(tiles["text"])
    shingle_sets = np.split(shingles, offsets[1:-1])
    component = tiles["component"].to_pylist()
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for indices_a, indices_b in _iter_candidate_pairs(minhash, tiles):
        for a, b in zip(indices_a.tolist(), indices_b.tolist()):
            root_a = find_root(component[a])
            root_b = find_root(component[b])
            if root_a != root_b and minhash.are_similar(
                shingle_sets[a], shingle_sets[b]
            ):
                parent[max(root_a, root_b)] = min(root_a, root_b)
    return {"a": list(parent), "b": list(parent.values())}
