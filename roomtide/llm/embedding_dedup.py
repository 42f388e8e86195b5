"""Near-duplicate embeddings, found with a forest of random-projection spill trees.

Each node of a tree splits its vectors by its own random hyperplane. Vectors close to the plane go
to both children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor
Algorithms", 2004). The planes follow from the seed and pass through the origin, so any task can
route any vector, and the chance to find a pair does not depend on the other data.

Vectors are compared within leaves. A leaf first sees only sketches, an eighth the size of their
vectors, and the vectors follow only where a sketch may have a partner. A pair is counted only in
the first leaf that it shares, so tasks report a count of links and one neighbour per vector, and
never list pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.numbers import is_finite
from roomtide.llm.arrays import (
    iter_group_indices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from roomtide.llm.linking import (
    LEFT,
    RIGHT,
    find_component_roots,
    assign_tiles,
    label_components,
    with_component,
)
from roomtide.llm.rows import flag_possible_matches
from roomtide.llm.tasks import Columns, map_groups, with_computed_columns, workspace
from roomtide.llm.vector_sketch import (
    may_be_within_distance,
    compute_sketches,
    normalize_rows,
)
from roomtide.operators.skew import skew_aware_aggregate
from roomtide.sources.storage import TempTables, materialize

# A leaf that no plane could thin out is compared in blocks of this many vectors.
BLOCK_VECTORS = 512
# A node draws its direction from this many, which its tree has for that level.
DIRECTIONS = 8
# A leaf's number is its tree, followed by this many bits for the path to it.
_PATH_BITS = 48


@dataclass(frozen=True)
class ForestConfig:
    """Vectors are linked if their cosine reaches ``min_cosine``.

    A label's trees are as deep as it takes to halve its vectors down to ``leaf_size``. ``spill`` is
    the overlap on either side of a plane, as a share of the distance between vectors that are just
    linked. The defaults find over 99% of such pairs in trees of depth 20.
    """

    min_cosine: float = 0.98
    trees: int = 8
    leaf_size: int = 128
    spill: float = 0.25
    seed: int = 0

    @property
    def link_distance(self) -> float:
        """How far apart two unit vectors are that are just linked."""
        return math.sqrt(2 - 2 * self.min_cosine)

    def leaves(
        self, vectors: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The row and the leaf for every place at which a row of ``vectors`` ends up."""
        units = normalize_rows(vectors)
        margin = self.spill * self.link_distance
        row, tree = np.divmod(np.arange(len(units) * self.trees), self.trees)
        path = np.ones_like(row)
        for level in range(depths.max()):
            random = np.random.default_rng([self.seed, level])
            heights = units @ random.standard_normal(
                (units.shape[1], self.trees * DIRECTIONS)
            )
            choice = (mix64(tree << _PATH_BITS | path) % DIRECTIONS).astype(int)
            height = heights[row, tree * DIRECTIONS + choice]
            splits = depths[row] > level
            ways = [~splits, splits & (height < margin), splits & (height >= -margin)]
            way, place = np.nonzero(ways)
            row, tree = row[place], tree[place]
            path = np.where(way == 0, path[place], 2 * path[place] + way - 1)
        # Trees without a split are all the same.
        is_new = (tree == 0) | (depths[row] > 0)
        return row[is_new], (tree << _PATH_BITS | path)[is_new]


def find_near_duplicate_vectors(
    rows: DataFrame,
    forest: ForestConfig = ForestConfig(),
    vector_column: str = "embedding",
    id_column: str = "vec_id",
    label_column: str | None = None,
) -> DataFrame:
    """One row per vector: its integer id, ``n_links``, ``component_id`` and ``kept``.

    Only vectors of equal length and, if a label is named, of equal label are compared. Every link
    is verified in double precision, and a pair exactly at the threshold is linked. ``n_links``
    counts the other rows linked directly. The component is the smallest id that links reach, and
    that one is kept.

    A row links with nothing if its id, label or vector is null, or if the vector is empty, zero or
    has a null or non-finite component; without an id it has a null component and is kept. Equal
    vectors are compared once and always linked. Rows that share an id each come back and share a
    component. Other columns are ignored, and no rows give none.
    """
    vectors = rows.select(
        col(id_column).cast("long").alias("id"),
        (col(label_column) if label_column else lit(0)).alias("label"),
        col(vector_column).alias("vector"),
    )
    has_direction = forall("vector", is_finite) & exists(
        "vector", lambda value: value != 0
    )
    is_usable = (isnotnull("id") & isnotnull("label") & has_direction).eqNullSafe(True)
    usable = vectors.filter(is_usable)

    with workspace(rows.sparkSession, "vector-forest") as scratch:
        points = scratch.add(
            usable.groupBy("label", "vector")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
            .withColumn("point", monotonically_increasing_id())
        )
        routed = scratch.add(_assign_leaves(points, forest, scratch))
        order, schema = ["tile", "side"], "tile long, side int, leaf long, point long"
        screened = map_groups(
            _build_tiles(routed, scratch),
            order,
            partial(_filter_candidates, forest),
            schema,
        )
        tiles = _with_vectors(scratch.add(screened), points, routed)
        schema = "point long, links long, a long, b long"
        found = scratch.add(
            map_groups(tiles, order, partial(_verify_candidates, forest), schema)
        )

        links = found.groupBy("point").agg(F.sum("links").alias("links"))
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        described = points.withColumn("digest", _vector_digest()).join(
            links, "point", "left"
        )
        counted = usable.select("id", _vector_digest().alias("digest")).join(
            described, "digest"
        )
        counted = materialize(counted.select("id", "first_id", n_links), "vector-links")
        copies = counted.filter(col("id") != col("first_id")).select("id", "first_id")
        roots = find_component_roots(found.select("a", "b").union(copies))

    unlinked = vectors.filter(~is_usable).select("id", lit(0))
    grouped = with_component(counted.select("id", "n_links").union(unlinked), roots)
    return grouped.withColumnRenamed("id", id_column)


def _vector_digest() -> Column:
    """128 bits that stand for a label and a vector, so that a join need not shuffle those."""
    return struct(
        *[xxhash64(lit(half), "label", "vector").alias(half) for half in "ab"]
    )


def _assign_leaves(
    points: DataFrame, forest: ForestConfig, scratch: TempTables
) -> DataFrame:
    """Each point's ``space`` of comparable vectors, its ``leaves`` there and its ``sketch``."""
    points = points.withColumn("width", size("vector"))
    depth = greatest(ceil(log2(count("*") / forest.leaf_size)), lit(0))
    spaces = skew_aware_aggregate(
        points, ["label", "width"], F.min("point").alias("space"), depth.alias("depth")
    )

    def find_leaves(values: pa.StructArray) -> Columns:
        vectors = values.field("vector")
        depths = values.field("depth").to_numpy()
        rows = []
        leaves = []
        sketches = np.empty(len(values), object)
        for _, chosen in iter_group_indices(vectors.value_lengths().to_numpy()):
            matrix = _to_scaled_matrix(vectors.take(chosen))
            row, leaf = forest.leaves(matrix, depths[chosen])
            rows.append(chosen[row])
            leaves.append(leaf)
            sketches[chosen] = np.array(compute_sketches(matrix), object)
        rows = np.concatenate(rows)
        leaves = np.concatenate(leaves)
        lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)), leaves[np.argsort(rows)]
        )
        return {"leaves": lists, "sketch": sketches}

    # Once stored, the spaces are broadcast if they are few, and then no vector is shuffled.
    points = points.join(scratch.add(spaces), ["label", "width"])
    schema = "leaves array<long>, sketch binary"
    routed = with_computed_columns(
        points, struct("vector", "depth"), find_leaves, schema
    )
    return routed.select("point", "space", "leaves", "sketch")


def _build_tiles(routed: DataFrame, scratch: TempTables) -> DataFrame:
    """The sketches of each leaf as one tile, or as several if the leaf is crowded."""
    leaf = ["space", "leaf"]
    placed = routed.withColumn("leaf", explode("leaves"))
    crowded = scratch.add(
        placed.groupBy(*leaf).count().filter(col("count") > BLOCK_VECTORS)
    )
    blocks = ceil(coalesce("count", lit(1)) / BLOCK_VECTORS)
    block = pmod(xxhash64("point"), blocks)
    tiles = assign_tiles(
        placed.join(crowded, leaf, "left"), leaf, block, blocks, blocks
    )
    return tiles.select("tile", "side", "leaf", "point", "sketch")


def _with_vectors(
    suspects: DataFrame, points: DataFrame, routed: DataFrame
) -> DataFrame:
    """Add what the exact comparison needs. Most other vectors stay out of the shuffle."""
    wanted = flag_possible_matches(points, "point", suspects).filter("maybe_listed")
    wanted = wanted.select("point", "first_id", "copies", "vector")
    return suspects.join(wanted, "point").join(
        routed.select("point", "leaves"), "point"
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of doubles, scaled exactly so that no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _iter_tiles(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows of each tile, and the places among them of the two sides that it compares."""
    side = tiles["side"].to_numpy()
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy()).tolist()):
        tile = slice(start, stop)
        yield tile, np.flatnonzero(side[tile] != RIGHT), np.flatnonzero(
            side[tile] != LEFT
        )


def _filter_candidates(forest: ForestConfig, tiles: pa.RecordBatch) -> Columns:
    """The rows whose sketches leave a link within their tile possible."""
    has_partner = np.zeros(len(tiles), bool)
    for tile, left, right in _iter_tiles(tiles):
        near = may_be_within_distance(
            tiles["sketch"][tile], left, right, forest.link_distance
        )
        near &= np.less.outer(left, right)
        has_partner[tile][left[near.any(axis=1)]] = True
        has_partner[tile][right[near.any(axis=0)]] = True
    return dict(zip(tiles.column_names, tiles.filter(has_partner).columns))


def _verify_candidates(forest: ForestConfig, tiles: pa.RecordBatch) -> Columns:
    """For each linked vector of each tile, its links there and the least vector they lead to."""
    copies = tiles["copies"].to_numpy()
    links = np.zeros(len(tiles), np.int64)
    root = np.arange(len(tiles))
    for tile, left, right in _iter_tiles(tiles):
        vectors = _to_scaled_matrix(tiles["vector"][tile])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        a, b = np.nonzero((cosines >= forest.min_cosine) & np.less.outer(left, right))
        if len(a):
            a, b = _deduplicate_pairs(tiles[tile], left[a], right[b])
            np.add.at(
                links[tile],
                np.concatenate([a, b]),
                copies[tile][np.concatenate([b, a])],
            )
            root[tile] = tile.start + label_components(len(vectors), a, b)

    linked = np.flatnonzero(links)
    ids = tiles["first_id"].to_numpy()
    point = tiles["point"].take(linked)
    return {
        "point": point,
        "links": links[linked],
        "a": ids[linked],
        "b": ids[root[linked]],
    }


def _deduplicate_pairs(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Those pairs of a tile's rows that share no leaf with a smaller number than the tile's."""
    offsets = tile["leaves"].offsets.to_numpy()
    all_leaves = tile["leaves"].values.to_numpy()
    rows = np.flatnonzero(np.bincount(np.concatenate([a, b])))
    counts = np.diff(offsets)[rows]
    holders = np.repeat(rows, counts)
    leaves = all_leaves[concat_ranges(offsets[rows], counts)]
    is_earlier = leaves < tile["leaf"][0].as_py()
    earlier, columns = np.unique(leaves[is_earlier], return_inverse=True)
    holds = np.zeros((len(tile), len(earlier)), np.float32)
    holds[holders[is_earlier], columns] = 1
    is_first = (holds @ holds.T)[a, b] == 0
    return a[is_first], b[is_first]
