import numpy as np
import pytest
from pyspark.sql.functions import col

from roomtide.llm import queries
from roomtide.llm.logistic import SparseRows, fit_logistic, sigmoid
from roomtide.llm.toxicity import ToxicityChain, TrainingConfig, fit_chain
from tests.llm.corpus import (
    TOXIC_WORDS,
    add_conflicting_columns,
    write_test_tables,
    generate_text,
    texts,
)
from tests.support import create_dataframe, get_sample_data_dir

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"


def example(doc_id: int) -> tuple[str, tuple[int, int, int]]:
    """Return a synthetic text and its labels. A text with both an insult and a threat is severe."""
    insult = int(doc_id % 3 == 0)
    threat = int(doc_id % 5 == 0)
    parts = [
        generate_text(doc_id, 30),
        TOXIC_WORDS[doc_id % 4] * insult,
        generate_text(-doc_id, 30),
        "Zorchify!" * threat,
    ]
    return " ".join(parts), (insult, threat, insult * threat)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    return SparseRows(rows, columns, matrix[rows, columns].astype(float), *matrix.shape)


@pytest.fixture(scope="module")
def chain(spark):
    docs = [(doc_id, example(doc_id)[0]) for doc_id in range(600)]
    labels = [(doc_id, *example(doc_id)[1]) for doc_id in range(600)]
    docs += [docs[0], (None, "mudwit"), (700, None), (701, ""), (702, "unlabelled")]
    labels += [
        (0, 0, 0, 0),
        (None, 1, 1, 1),
        (700, 0, None, 0),
        (701, None, None, None),
    ]
    docs = add_conflicting_columns(texts(spark, docs))
    labels = create_dataframe(spark, labels, LABELS_SCHEMA)
    return ToxicityChain.fit(docs, labels, CATEGORIES)


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    predictions_df = chain.predict(
        texts(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(1000, 1300)])
    )
    for row in predictions_df.collect():
        assert (
            tuple(round(row[f"p_{category}"]) for category in CATEGORIES)
            == example(row.doc_id)[1]
        )
    assert [len(weights) - 2 * len(chain.cues) for weights in chain.weights] == [
        1,
        2,
        3,
    ]
    assert (chain.weights[2][-2:] > 0).all()


def test_toxicity_filter_handles_edge_case_texts(spark, chain):
    long_text = generate_text(1, 300_000)
    harmless_rows = [(None, None), (1, ""), (2, long_text), (3, "ka lo"), (3, "ka lo")]
    docs_df = add_conflicting_columns(
        texts(spark, [*harmless_rows, (4, f"{long_text} MUDWIT."), (5, "(slopjaws)")])
    )
    filtered_df = chain.keep_harmless(docs_df, ["insult"])
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.orderBy("doc_id").collect()] == harmless_rows


def test_downstream_classifiers_train_on_out_of_fold_probabilities():
    """Each row has a unique feature, so the first classifier can only memorize its labels."""
    labels = np.arange(200) % 2.0
    features = to_sparse_rows(np.column_stack([np.eye(200), np.ones(200)]))
    first_weights, second_weights = fit_chain(
        features, np.column_stack([labels, labels]), np.arange(200) % 5, 0.1
    )
    assert (sigmoid(features.times(first_weights)).round() == labels).all()
    assert abs(second_weights[-1]) < 0.1


def test_fit_logistic_converges_to_constrained_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.random((2000, 30)) < 0.2
    labels = (rng.random(2000) < sigmoid(matrix @ rng.normal(size=30))).astype(float)
    lower_bounds = np.where(np.arange(30) < 20, 0, -np.inf)
    weights = fit_logistic(to_sparse_rows(matrix), labels, np.ones(30), lower_bounds)
    gradient = matrix.T @ (sigmoid(matrix @ weights) - labels) + weights
    at_lower_bound = weights <= lower_bounds + 1e-3
    assert at_lower_bound.any() and (gradient[at_lower_bound] > 0).all()
    assert np.abs(gradient[~at_lower_bound]).max() < 0.05


def test_max_examples_limits_training_sample(spark):
    docs_df = texts(spark, [(doc_id, example(doc_id)[0]) for doc_id in range(300)])
    labels_df = create_dataframe(
        spark, [(doc_id, *example(doc_id)[1]) for doc_id in range(300)], LABELS_SCHEMA
    )
    assert (
        ToxicityChain.fit(
            docs_df, labels_df, ["insult"], TrainingConfig(max_examples=5)
        ).cues
        == ()
    )


@pytest.mark.parametrize("docs", [[], [(1, "mudwit", None, None)]])
def test_flags_no_documents_when_labels_are_empty(spark, tmp_path, docs):
    scores_df = queries.score_toxicity(
        spark, write_test_tables(tmp_path, documents=docs, labels=[])
    )
    assert list(map(tuple, scores_df.collect())) == [(1, False, 0.0, 0.0)] * len(docs)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    is_held_out = col("doc_id") % 4 == 0
    docs_df = queries.read_corpus_table(spark, data_dir)
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    labels_df = labels_df.withColumn("junk", col("quality") == 0)
    chain = ToxicityChain.fit(
        docs_df, labels_df.filter(~is_held_out), ["junk", "toxic"]
    )
    rows = (
        chain.predict(docs_df.join(labels_df.filter(is_held_out), "doc_id"))
        .drop("text")
        .collect()
    )
    assert np.mean([row.p_toxic >= 0.5 for row in rows if row.toxic]) > 0.85
    assert np.mean([row.p_toxic >= 0.5 for row in rows if not row.toxic]) < 0.01
