import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from roomtide.llm import language_model, queries
from roomtide.llm.language_model import PitmanYorModel
from roomtide.llm.restaurants import SamplingConfig
from roomtide.llm.seating import EXACT_CUSTOMERS, Prior
from tests.llm.corpus import (
    add_conflicting_columns,
    write_test_tables,
    fold,
    generate_text,
    texts,
    tokenize,
)
from tests.support import to_multiset, get_sample_data_dir

END = " "
CONTEXTS = Prior(0.5, 2.0)
PARENT = Prior(0.4, 3.0)
TRAINING_TEXTS = ["a b a b a b c", "A b c c", "b a b", "", None, "d a b a b"] * 3 + [
    "e a f"
]


def tokens(text: str | None) -> list[str]:
    return [*tokenize(text), END]


def run_sequential_sampler(
    training_texts: list, sweeps: int
) -> dict[tuple[str, str], float]:
    """Return mean predictive probabilities from a Gibbs sampler that reseats one customer at a time."""
    rng, restaurants = np.random.default_rng(0), {}
    bigrams = [
        bigram for text in training_texts for bigram in pairwise([END, *tokens(text)])
    ]
    vocabulary = sorted({word for _, word in bigrams} | {"unknown"})

    def get_table_weights(context, word) -> tuple[list[float], float]:
        prior = PARENT if context is None else CONTEXTS
        tables_by_word = restaurants.setdefault(context, {})
        table_sizes = [size for tables in tables_by_word.values() for size in tables]
        base_prob = (
            1 / len(vocabulary) if context is None else predict_probability(None, word)
        )
        new_table_weight = (
            prior.strength + prior.discount * len(table_sizes)
        ) * base_prob
        existing_table_weights = [
            size - prior.discount for size in tables_by_word.setdefault(word, [])
        ]
        return [*existing_table_weights, new_table_weight], prior.strength + sum(
            table_sizes
        )

    def predict_probability(context, word) -> float:
        weights, total = get_table_weights(context, word)
        return sum(weights) / total

    def sample_index(weights) -> int:
        return int(np.searchsorted(np.cumsum(weights), rng.random() * sum(weights)))

    def add_customer(context, word):
        table_index = sample_index(get_table_weights(context, word)[0])
        tables = restaurants[context][word]
        if table_index == len(tables):
            tables.append(0)
            if context is not None:
                add_customer(None, word)
        tables[table_index] += 1

    def remove_customer(context, word):
        tables = restaurants[context][word]
        tables[sample_index(tables)] -= 1
        if 0 in tables:
            tables.remove(0)
            if context is not None:
                remove_customer(None, word)

    mean_probs = Counter()
    for bigram in bigrams:
        add_customer(*bigram)
    for _ in range(sweeps):
        for bigram in bigrams:
            remove_customer(*bigram)
            add_customer(*bigram)
        mean_probs.update(
            {
                (v, w): predict_probability(v, w) / sweeps
                for v in vocabulary
                for w in vocabulary
            }
        )
    return mean_probs


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a 3x3 tile grid, with short codes for only the most frequent words."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "FREQUENT_WORDS", 3)
        config = SamplingConfig(CONTEXTS, PARENT, seatings=12, tokens_per_tile=15)
        return PitmanYorModel.fit(texts(spark, enumerate(TRAINING_TEXTS)), config)


def exact_table_count_probabilities(
    customers: int, discount: float, weight: float
) -> np.ndarray:
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_log_weights = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            [*existing_table_log_weights, -np.inf],
            [-np.inf, *(log_weights + math.log(weight))],
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize(
    "customers", [1, 2, 9, EXACT_CUSTOMERS, EXACT_CUSTOMERS + 1, 1000]
)
@pytest.mark.parametrize("weight", [0.01, 3.0, 80.0, 1e5])
def test_sampled_table_counts_match_posterior_mean(customers, weight):
    samples = Prior(0.7, 1).draw_tables(
        np.full(4000, customers), np.full(4000, weight), np.random.default_rng(0)
    )
    probs = exact_table_count_probabilities(customers, 0.7, weight)
    table_counts = np.arange(1, customers + 1)
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(probs @ table_counts, rel=0.04)


def test_scores_match_sequential_gibbs_sampler(spark, model):
    input_texts = ["a b", "b a", "c c c", "", "e a f", "f d", "unknown b", "a unknown"]
    probs = run_sequential_sampler(TRAINING_TEXTS, sweeps=400)
    assert model.grid.side == 3
    for row in model.score(texts(spark, enumerate(input_texts))).collect():
        bigrams = pairwise([END, *tokens(input_texts[row.doc_id])])
        expected = sum(math.log10(probs[bigram]) for bigram in bigrams)
        assert row.score == pytest.approx(expected, abs=0.04 * row.n_tokens)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_deterministic_seating_matches_closed_form_probabilities(spark):
    config = SamplingConfig(CONTEXTS, PARENT, burn_in=0, seatings=2)
    docs_df = texts(spark, [(1, "a b"), (2, "b new")])
    oov_prob = (3 + 0.4 * 3) / 4 / (3 + 3)
    unigram_prob = (1 - 0.4) / (3 + 3) + oov_prob
    backoff_weight = (2 + 0.5) / (2 + 1)
    bigram_prob = (1 - 0.5) / (2 + 1) + backoff_weight * unigram_prob
    result_df = PitmanYorModel.fit(docs_df.filter("doc_id = 1"), config).score(docs_df)
    expected = {
        1: math.log10(bigram_prob**3),
        2: math.log10(backoff_weight**2 * unigram_prob**2 * oov_prob),
    }
    assert dict(result_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


def test_handles_edge_case_rows_with_and_without_hot_tile_replication(
    spark, model, monkeypatch
):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (3, "zz"),
        (4, "a " * 10**6),
    ]
    docs_df = add_conflicting_columns(texts(spark, rows))
    result_rows = model.score(docs_df).orderBy("doc_id", "n_tokens").collect()
    expected_counts = [
        (None, 3, 3),
        (1, 1, 1),
        (2, 1, 1),
        (3, 2, 1),
        (3, 3, 3),
        (3, 3, 3),
    ]
    assert [row[:3] for row in result_rows] == [
        *expected_counts,
        (4, 10**6 + 1, 10**6 + 1),
    ]
    assert (
        result_rows[0][1:] == result_rows[4][1:] == result_rows[5][1:]
        and result_rows[1][1:] == result_rows[2][1:]
    )
    monkeypatch.setattr(language_model, "SCORED_BYTES_PER_TASK", 100_000)
    assert to_multiset(model.score(docs_df)) == to_multiset(result_rows)


def test_model_is_independent_of_input_partitioning(spark):
    docs_df = texts(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(40)])
    config = SamplingConfig(burn_in=1, seatings=1, tokens_per_tile=1000)
    first_df, second_df = (
        PitmanYorModel.fit(docs_df.repartition(n), config).score(docs_df)
        for n in (1, 5)
    )
    assert to_multiset(first_df) == to_multiset(second_df)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_training_set(spark, tmp_path, count):
    held_out_id = next(doc_id for doc_id in range(99) if fold(doc_id, 10) == 0)
    data_dir = write_test_tables(
        tmp_path, documents=[(held_out_id, "a b", None, None)] * count
    )
    result_rows = queries.score_fluency(spark, data_dir).collect()
    assert (
        list(map(tuple, result_rows)) == [(held_out_id, True, 3, 0, 0, 0, 0, 1)] * count
    )


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    text_by_id = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    unigram_counts = Counter(
        token
        for doc_id, text in text_by_id.items()
        if fold(doc_id, 10)
        for token in tokens(text)
    )
    total_tokens = unigram_counts.total()
    result_rows = queries.score_fluency(spark, data_dir).collect()
    assert len(result_rows) == len(text_by_id)
    for row in result_rows:
        train_counts = np.array(
            [unigram_counts[token] for token in tokens(text_by_id[row.doc_id])]
        )
        expected_base_score = np.log10(
            (train_counts + 0.1) / (total_tokens + 0.1 * (len(unigram_counts) + 1))
        ).sum()
        assert row[1:5] == (
            fold(row.doc_id, 10) == 0,
            len(train_counts),
            (train_counts > 0).sum(),
            total_tokens,
        )
        assert row.base_score == pytest.approx(expected_base_score, rel=1e-10)
    assert (
        np.mean([row.score > row.base_score for row in result_rows if row.held_out])
        > 0.9
    )
