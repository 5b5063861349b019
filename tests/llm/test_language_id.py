from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from ticksieve.llm import language_id, queries
from ticksieve.llm.language_id import Settings, fit_language_model, identify_languages
from ticksieve.llm.words import mix64

# Synthetic languages, each defined by its syllables.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ba be di do fu ga",
    "bb": "ba be schü tz ör ung",
    "cc": "жа ло ми ну до ра",
}
FAST_SETTINGS = Settings(max_examples=330, rounds=2, epochs_per_round=4)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 600, "bb": 120, "cc": 110}
    rows = [
        (n, generate_text(n, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [
        (1, None, "dd"),
        (2, "123", "dd"),
        (None, "some words", None),
        *rows[:1] * 300,
    ]
    return fit_language_model(make_labelled_df(spark, rows), FAST_SETTINGS)


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    labels = list(SYLLABLES_BY_LANGUAGE) * 10
    rows = [
        (n, generate_text(5000 + n, 12, SYLLABLES_BY_LANGUAGE[lang]).upper())
        for n, lang in enumerate(labels)
    ]
    # The prediction must use the whole text, not just a prefix.
    rows.append(
        (
            30,
            generate_text(0, 500, SYLLABLES_BY_LANGUAGE["aa"])
            + generate_text(0, 20_000, SYLLABLES_BY_LANGUAGE["cc"]) * 12,
        )
    )
    predictions = model.identify(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.language for row in predictions] == [*labels, "cc"]
    assert not any(row.rejected for row in predictions)


def test_unknown_script_is_rejected_and_text_without_letters_is_undetermined(
    spark, model
):
    rows = [(1, "漢字 仮名 交じり"), (2, "12 + 3 = 15 €"), *make_edge_case_rows()]
    predictions = model.identify(documents(spark, rows)).collect()
    assert sort_rows([row.doc_id] for row in predictions) == sort_rows(
        [row[0]] for row in rows
    )
    assert {row.doc_id for row in predictions if row.language == "und"} == {
        2,
        9000,
        9001,
        9002,
    }
    assert all(
        row.rejected for row in predictions if row.doc_id == 1 or row.language == "und"
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_match_subword_reference_and_ties_break_alphabetically(spark, model):
    words = ["ba", "schütz", "жало", "ba", "a"]
    padded_words = [f" {word} ".encode() for word in words]
    ngrams = [
        padded[end - n : end]
        for padded in padded_words
        for n in (2, 3, 4)
        for end in range(n, len(padded) + 1)
    ]
    buckets = (
        mix64(np.array(list(map(int.from_bytes, ngrams)), np.uint64))
        % FAST_SETTINGS.buckets
    )
    high_temperature_model = replace(model, temperature=9.0)
    exp_logits = np.exp(model.embeddings[buckets].mean(axis=0) @ model.output / 9)
    docs = documents(spark, [(1, "Ba, SCHÜTZ 12 жало-ba a")])
    prediction = high_temperature_model.identify(docs).first()
    assert prediction.language == model.languages[exp_logits.argmax()]
    assert prediction.score == pytest.approx(
        exp_logits.max() / exp_logits.sum(), rel=1e-5
    )
    assert (
        replace(model, output=model.output * 0).identify(docs).first().language == "aa"
    )


def test_only_rare_language_is_replicated_to_every_shard(spark):
    examples = spark.range(1001).selectExpr(
        "id AS text_hash", "IF(id = 0, 'it', 'en') AS label"
    )
    assignments = language_id._assign_shards(
        examples, {"en": 1000, "it": 1}, shards=8
    ).collect()
    assert sorted(row.shard for row in assignments if row.label == "it") == list(
        range(8)
    )
    assert sorted(row.text_hash for row in assignments if row.label == "en") == list(
        range(1, 1001)
    )
    assert np.bincount([row.shard for row in assignments]).max() < 170


def test_handles_single_language_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "some words")])
    single_language_df = make_labelled_df(spark, [(1, "other words", "aa")])
    assert (
        identify_languages(docs, single_language_df, FAST_SETTINGS).first().language
        == "aa"
    )
    assert (
        identify_languages(docs, make_labelled_df(spark, []), FAST_SETTINGS)
        .first()
        .language
        == "und"
    )
    assert identify_languages(
        documents(spark, []), make_labelled_df(spark, []), FAST_SETTINGS
    ).isEmpty()


def test_held_out_accuracy_on_recorded_corpus(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    labels_df = queries.table(spark, sf_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.language_predictions(spark, sf_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_df.collect()]) >= 0.98
