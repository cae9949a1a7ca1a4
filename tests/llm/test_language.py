import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootlake.llm import language
from lootlake.llm.corpus import read_table
from lootlake.llm.queries import document_languages
from tests.llm.support import documents, sort_rows, generate_text, values
from tests.support import collect_records

SYLLABLES = {"ka": "ka lo mi ne su", "zh": "zh rék ost vy dra", "el": "κα λη μέ ρα"}


def count_greedy_phrases(text, sample):
    count = 0
    for start in range(0, len(text), language.LANE_BYTES):
        phrase = None
        for byte in text[start : start + language.LANE_BYTES]:
            if phrase is None or phrase + bytes([byte]) not in sample:
                count, phrase = count + 1, b""
            phrase += bytes([byte])
    return count


@settings(deadline=None)
@given(
    st.text("abé ", max_size=60), st.lists(st.text("abcé .", max_size=40), min_size=1)
)
def test_phrase_counts_match_naive_substring_search(training_text, texts):
    sample = language.normalise_texts(pa.array([training_text]))[0].tobytes()
    model = language.LanguageModel(
        "xx", len(sample), language.build_suffix_automaton(sample)
    )
    data, lengths = language.normalise_texts(pa.array([text * 9 for text in texts]))
    normalised_texts = [
        part.tobytes() for part in np.split(data, np.cumsum(lengths)[:-1])
    ]
    counts = language.count_phrases(data, lengths, [model])
    assert counts.tolist() == [
        [count_greedy_phrases(text, sample) for text in normalised_texts]
    ]


@pytest.fixture(scope="module")
def labelled():
    rows = [
        (n, generate_text(syllables, 60, n), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return rows + [
        (1, None, "ka"),
        (2, "123", "digits"),
        (3, generate_text(SYLLABLES["zh"], 9, 0), None),
    ]


@pytest.fixture(scope="module")
def models(spark, labelled):
    return language.train_language_models(
        documents(spark, labelled), passages_per_language=12
    )


def test_training_sample_ignores_duplicates_and_row_order(spark, labelled, models):
    reordered_df = documents(spark, labelled[::-1] + labelled[:1] * 50).coalesce(1)
    retrained_models = language.train_language_models(
        reordered_df, passages_per_language=12
    )
    assert [model.lang for model in models] == ["el", "ka", "zh"]
    assert all(
        np.array_equal(a.edges, b.edges) for a, b in zip(models, retrained_models)
    )
    with pytest.raises(ValueError, match="more than 2"):
        language.train_language_models(reordered_df, max_languages=2)


def test_handles_edge_case_rows(spark, models):
    mixed_text = (
        generate_text(SYLLABLES["ka"], 20_000, 1)
        + " "
        + generate_text(SYLLABLES["zh"], 90_000, 2)
    )
    identifiable = [
        (1, generate_text(SYLLABLES["el"], 8, 3).upper(), "el"),
        (None, mixed_text, "zh"),
    ]
    identifiable += [(2, "Kalo, misu: nekami!", "ka")] * 2
    undetermined = [(3, None, "und"), (4, "", "und"), (5, "12 + 3 € 😀", "und")]
    docs_df = documents(
        spark,
        [(doc_id, text, "wrong") for doc_id, text, _ in identifiable + undetermined],
    )
    predictions = values(
        language.identify_languages(docs_df, models), "doc_id", "lang_pred", "score"
    )
    assert [row[:2] for row in predictions] == sort_rows(
        row[::2] for row in identifiable + undetermined
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )

    filtered_df = language.filter_by_language(
        docs_df.union(documents(spark, [(6, "日本語の文章です")])), models
    )
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "score") == sort_rows(
        (row[0], "extra") for row in identifiable
    )


def test_tie_resolves_to_first_language(spark):
    duplicates_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    result_df = language.identify_languages(
        duplicates_df, language.train_language_models(duplicates_df)
    )
    assert (
        values(result_df, "lang_pred", "score")
        == [("a", pytest.approx(10 / 11 / 2))] * 2
    )


def test_filter_keeps_text_tied_between_requested_languages(spark):
    duplicates_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    tied_models = language.train_language_models(duplicates_df)
    assert values(
        language.filter_by_language(duplicates_df, tied_models), "doc_id"
    ) == [(1,), (2,)]
    assert (
        values(
            language.filter_by_language(duplicates_df, tied_models, languages=["a"]),
            "doc_id",
        )
        == []
    )


def test_filter_keeps_only_requested_languages(spark, models):
    docs_df = documents(
        spark,
        [
            (1, generate_text(syllables, 30, 99), lang)
            for lang, syllables in SYLLABLES.items()
        ],
    )
    filtered_df = language.filter_by_language(docs_df, models, languages=["el", "zh"])
    assert values(filtered_df, "lang") == [("el",), ("zh",)]
    with pytest.raises(ValueError, match="no model"):
        language.filter_by_language(docs_df, models, languages=["xx"])


def test_empty_tables(spark, models):
    assert language.train_language_models(documents(spark, [])) == []
    assert (
        values(language.identify_languages(documents(spark, []), models), "score") == []
    )
    no_models_df = language.identify_languages(documents(spark, [(1, "text")]), [])
    assert values(no_models_df, "lang_pred", "score") == [("und", 0)]
    unlabelled_df = documents(spark, [(1, "text"), (2, "2"), (3, None)])
    assert values(language.filter_by_language(unlabelled_df, []), "doc_id") == [(1,)]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(values(read_table(spark, data_dir, "documents"), "doc_id", "lang"))
    held_out = [
        row
        for row in collect_records(document_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.99
    )
