"""Test language identification on held-out documents and on mixtures of synthetic languages."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tests.llm.support import documents, collect_sorted_by_id
from tillhouse.llm import language, plans

SYLLABLES = {
    "aa": "ka lo mi ta ru ne",
    "bb": "sch ung ei ber ach ne",
    "cc": "é ou eau tion qui ne",
}


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "unlabelled words"), ("aa", None), ("digits", "123")]
    return language.train_language_model(
        make_labelled_df(
            spark,
            [(lang, generate_language_text(lang, 3000, 9)) for lang in SYLLABLES]
            + invalid_rows,
        )
    )


def identify(spark, model, texts):
    return collect_sorted_by_id(
        language.identify_languages(documents(spark, texts), model)
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample):
    predictions = collect_sorted_by_id(plans.document_languages(spark, sample_dir))
    docs = sample("documents")
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 for doc in docs
    ]
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, docs)
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_detects_languages_and_shares_in_mixed_text(spark, model):
    mixtures = [{"bb": 400}, {"cc": 280, "aa": 120}, {"aa": 200, "bb": 140, "cc": 60}]
    texts = [
        " ".join(
            generate_language_text(lang, n_words).upper()
            for lang, n_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for row, mixture in zip(identify(spark, model, texts), mixtures):
        assert [entry.lang for entry in row.languages] == list(
            mixture
        ) and row.lang_pred == row.languages[0].lang
        assert [entry.share for entry in row.languages] == approx(
            [n / 400 for n in mixture.values()], abs=0.03
        )
        assert row.score == approx(row.languages[0].share)


def test_single_foreign_word_is_ignored_and_ambiguous_word_scores_low(spark, model):
    noisy_row, ambiguous_row = identify(
        spark, model, [generate_language_text("aa", 300) + " schungei", "ne"]
    )
    assert [entry.lang for entry in noisy_row.languages] == [
        "aa"
    ] and ambiguous_row.score < 0.6


def test_unknown_script_gets_known_language_with_zero_score(spark, model):
    (row,) = identify(spark, model, ["совсем другой язык без примеров"])
    assert (
        row.lang_pred in model.languages
        and row.score == 0
        and row.languages[0].lang == "und"
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = (
        generate_language_text("aa", 100_000)
        + " "
        + generate_language_text("bb", 150_000)
    )
    *no_letter_rows, first_row, duplicate_row, long_row = identify(
        spark, model, [None, "", "12 ?! 🧦", "kalo mi", "kalo mi", long_text]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in no_letter_rows] == [
        ("und", 0, [])
    ] * 3
    assert (
        first_row[1:] == duplicate_row[1:]
        and first_row.lang_pred == "aa"
        and first_row["a.b"] == "extra"
    )
    assert (long_row.lang_pred, long_row.score) == ("bb", approx(0.6, abs=0.01))


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train_language_model(
        make_labelled_df(spark, [("zz", "same words"), ("yy", "same words")])
    )
    (row,) = identify(spark, tied_model, ["same words"])
    assert (row.lang_pred, row.score) == ("yy", approx(0.5))


def test_empty_tables(spark, model):
    assert identify(spark, model, []) == []
    assert (
        identify(
            spark, language.train_language_model(make_labelled_df(spark, [])), ["kalo"]
        )[0].lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        language.train_language_model(
            spark.range(300).select(col("id").alias("lang"), lit("a").alias("text"))
        )
