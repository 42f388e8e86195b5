import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import embedding_dedup, queries
from roomtide.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from roomtide.llm.vector_sketch import may_be_within_distance, compute_sketches
from tests.llm.corpus import (
    SCHEMAS,
    add_conflicting_columns,
    write_test_tables,
    reference_connected_components,
)
from tests.support import INF, NAN, to_multiset, create_dataframe


def perturb_vectors(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & np.equal.outer(
        labels, labels
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency, 1))].tolist()
    )
    return [
        (vec_id, n - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids.tolist(), adjacency.sum(1))
    ]


@pytest.mark.parametrize("block_vectors", [embedding_dedup.BLOCK_VECTORS, 40])
def test_neighbor_counts_and_groups_match_brute_force(
    spark, monkeypatch, block_vectors
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block_vectors)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 24))
    neighbors = perturb_vectors(base_vectors[:400], rng.uniform(0.97, 1, (400, 1)), rng)
    dense_cluster = perturb_vectors(np.repeat(base_vectors[:1], 300, axis=0), 0.99, rng)
    vectors = np.vstack(
        [base_vectors, neighbors, dense_cluster, base_vectors[[2] * 100]]
    ).astype(np.float32)
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = create_dataframe(spark, rows, SCHEMAS["embeddings"])
    result_df = find_near_duplicate_vectors(
        embeddings_df, ForestConfig(leaf_size=32), label_column="label"
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows))


def test_recall_at_the_threshold_in_deep_trees():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1000, 64))
    leaf_assignments = [
        set(zip(*ForestConfig().leaves(batch, np.full(1000, 20))))
        for batch in (vectors, perturb_vectors(vectors, 0.98, rng))
    ]
    assert len({row for row, _ in leaf_assignments[0] & leaf_assignments[1]}) >= 990
    assert len({leaf for _, leaf in leaf_assignments[0]}) > 0.98 * len(
        leaf_assignments[0]
    )


def apply_sketch_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sketches = pa.array(compute_sketches(np.vstack([left, right])))
    indices_by_side = np.split(np.arange(len(sketches)), [len(left)])
    return may_be_within_distance(
        sketches, *indices_by_side, ForestConfig().link_distance
    )


@pytest.mark.parametrize("width", [2, 7, 64, 768])
def test_sketch_filter_has_no_false_negatives_at_threshold(width):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [rng.normal(size=(300, width)), rng.standard_cauchy((300, width))]
    )
    assert (
        apply_sketch_filter(vectors, perturb_vectors(vectors, 0.98, rng))
        .diagonal()
        .all()
    )


def test_sketches_are_compact_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 64))
    assert {len(sketch) for sketch in compute_sketches(vectors)} == {33}
    assert not apply_sketch_filter(vectors, perturb_vectors(vectors, 0.8, rng)).any()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [(1, [3.0, 4.0], None), (2, [3.0, 4.0], None), (None, [3.0, 4.0], 1)]
    rows += [(3, [3.0, 4.0], 2), (4, [3.0, 4.0, 0.0], 1), (5, [-3.0, -4.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (6, [3e300, 4e300], 1),
        (7, [3e-300, 4e-300], 1),
        *[(8, [3.0, 4.0], 1)] * 2,
    ]
    embeddings_df = add_conflicting_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    )
    expected_duplicates = [
        (6, 3, 6, True),
        (7, 3, 6, False),
        (8, 3, 6, False),
        (8, 3, 6, False),
    ]
    assert to_multiset(
        find_near_duplicate_vectors(embeddings_df, label_column="label")
    ) == to_multiset(expected_singletons + expected_duplicates)


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = create_dataframe(
        spark, [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 2)], SCHEMAS["embeddings"]
    )
    result_df = find_near_duplicate_vectors(embeddings_df, ForestConfig(min_cosine=0.8))
    assert to_multiset(result_df) == to_multiset([(1, 1, 1, True), (2, 1, 1, False)])


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_test_tables(tmp_path, embeddings=[])
    assert queries.deduplicate_embeddings(spark, data_dir).collect() == []
