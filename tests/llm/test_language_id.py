import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import queries
from roomtide.llm.language_id import LanguageIdentifier, normalize_texts
from roomtide.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    add_conflicting_columns,
    write_test_tables,
    fold,
    generate_text,
    texts,
)
from tests.support import to_multiset, create_dataframe, get_sample_data_dir

LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 80, lang), lang, "web")
    for doc_id, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, None, "aa", None),
        (70, "12 34", "digits", "web"),
        (71, generate_text(1), None, None),
    ]
    return LanguageIdentifier.fit(
        create_dataframe(spark, LABELLED_DOCS * 2 + invalid_rows, DOCUMENTS_SCHEMA),
        sample_bytes=4000,
    )


def greedy_phrase_starts(sample: bytes, text: bytes) -> list[int]:
    starts = [0]
    for end in range(1, len(text)):
        if text[starts[-1] : end + 1] not in sample:
            starts.append(end)
    return starts


@settings(deadline=None)
@given(
    st.text("abc", min_size=1), st.text("abcd", min_size=1), st.sampled_from([1, 900])
)
def test_phrases_are_the_greedy_longest_matches(sample, text, repeats):
    sample = sample.encode()
    text = text.encode() * repeats
    starts = SuffixAutomaton.of(sample).phrase_starts(np.frombuffer(text, np.uint8))
    assert starts.tolist() == greedy_phrase_starts(sample, text)


def test_normalization_lowercases_and_strips_non_letters():
    assert (
        normalize_texts(["Ça va?\0 12 OUI!", "", "x"]).decode()
        == " ça va oui \0 \0 x \0"
    )


def test_fit_skips_invalid_rows_and_respects_sample_limit(identifier):
    assert [language.name for language in identifier.languages] == ["aa", "bb", "cc"]
    assert all(
        3000 < language.sample_bytes <= 4000 for language in identifier.languages
    )


def test_handles_edge_case_texts(spark, identifier):
    mostly_cc = f"{generate_text(1, 3000, 'aa')} {generate_text(2, 300_000, 'cc')}"
    cases = [(None, "und"), ("", "und"), (" 1, 2 … 😀 ́", "und"), (mostly_cc, "cc")]
    cases += [(generate_text(900, 20, "bb").upper(), "bb")] * 2
    result_df = identifier.identify(
        add_conflicting_columns(texts(spark, [(None, text) for text, _ in cases]))
    )
    rows = result_df.collect()
    assert to_multiset((row.text, row.lang_pred) for row in rows) == to_multiset(cases)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
        for row in rows
    )
    assert result_df.columns.count("score") == 1


def test_breaks_ties_alphabetically(spark):
    same_text_df = create_dataframe(
        spark,
        [(1, "same words", "y", None), (2, "same words", "x", None)],
        DOCUMENTS_SCHEMA,
    )
    result_df = (
        LanguageIdentifier.fit(same_text_df)
        .identify(same_text_df)
        .select("lang_pred", "score")
    )
    assert to_multiset(result_df) == {("x", 0.5): 2}


def test_handles_empty_input(spark, identifier):
    empty_df = create_dataframe(spark, [], DOCUMENTS_SCHEMA)
    assert identifier.identify(empty_df).collect() == []
    assert (
        LanguageIdentifier.fit(empty_df).identify(texts(spark, [(1, "ka")])).first()[2]
        == "und"
    )


def test_excludes_held_out_rows_from_training(spark, tmp_path):
    rows = [
        (doc_id, text, "zz" if fold(doc_id, 4) == 2 else lang, lang)
        for doc_id, text, lang, _ in LABELLED_DOCS
    ]
    result_df = queries.identify_languages(
        spark, write_test_tables(tmp_path, documents=rows)
    )
    expected = [
        (doc_id, fold(doc_id, 4) == 2, lang) for doc_id, _, lang, _ in LABELLED_DOCS
    ]
    assert to_multiset(
        result_df.select("doc_id", "held_out", "lang_pred")
    ) == to_multiset(expected)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs_df = queries.read_corpus_table(spark, data_dir)
    held_out_df = queries.identify_languages(spark, data_dir).filter("held_out")
    rows = held_out_df.join(docs_df, "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
