"""Tests for language identification from text, with fallback to markup, domain suffix and host."""

import pytest
from pyspark.sql.functions import lit

from settlebook.llm import language
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

# These sentences and the URLs below are synthetic test data.
SENTENCES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald",
    "en": "the quick brown fox jumps over the lazy dog and then runs through the woods",
    "fr": "le renard brun rapide saute par-dessus le chien paresseux et court dans la forêt",
}
SCHEMA = "name string, text string, url string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    return language.train_text_model(
        table(spark, "lang string, text string", [*SENTENCES.items(), (None, "x")])
    )


@pytest.fixture(scope="module")
def found(spark, model):
    rows = [
        *[("english", SENTENCES["en"], "https://news.example.com/a", "en")] * 40,
        *[("french", SENTENCES["fr"], "https://fr.example.com/a", "fr")] * 12,
        *[("german", SENTENCES["de"], "https://www.laden.org/a", None)] * 12,
        ("misdeclared", SENTENCES["de"] * 20_000, "https://news.example.com/b", "en"),
        ("by host", "", "HTTP://user@FR.example.com:8080/?q=a.de", None),
        ("by domain", "12 34", "https://new.laden.org", None),
        ("by learnt suffix", None, "other.org/a", None),
        ("by country", None, "https://unseen.fr/", None),
        ("by markup", None, "https://unseen.net/", "de"),
        ("unknown code", None, "", "xx"),
        *[("odd", text, None, None) for text in EDGE_CASE_TEXTS],
    ]
    input_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "language", "host", "vote", "row"
    )
    result = language.identify_languages(
        input_df, model, keep=["name", "language", "host"]
    ).collect()
    assert len(result) == len(rows) and {row.host for row in result} == {"mine"}
    return {row.name: row for row in result}


@pytest.mark.parametrize(
    ("name", "expected", "by_text"),
    [
        ("english", "en", "en"),
        ("misdeclared", "de", "de"),
        ("by host", "fr", None),
        ("by domain", "de", None),
        ("by learnt suffix", "de", None),
        ("by country", "fr", None),
        ("by markup", "de", None),
        ("unknown code", "en", None),
    ],
)
def test_identifies_language_from_each_signal(found, name, expected, by_text):
    assert (found[name].language, found[name].text_language) == (expected, by_text)


def test_host_prior_is_smoothed_hierarchically(spark, model):
    rows = [
        *[("known", SENTENCES["fr"] * 9, "a.site.com", None)] * 2,
        ("blank", "", "a.site.com", None),
    ]
    result = language.identify_languages(
        table(spark, SCHEMA, rows), model, ["name"], smoothing=2
    )
    expected_prior = (2 + 1) / (2 + 3)
    for _ in ("suffix", "domain", "host"):
        expected_prior = (2 + 2 * expected_prior) / (2 + 2)
    assert result.filter("name = 'blank'").first().confidence == pytest.approx(
        expected_prior
    )


def test_extracts_declared_language_from_html(spark):
    pages = [
        "<HTML class='x' LANG=\"de-AT\">",
        "<html xml:lang=FR>",
        "<html><meta content='es' http-equiv='Content-Language'>",
        "<html data-lang='de'><p lang='de'>",
        None,
    ]
    declared = table(spark, "html string", [(page,) for page in pages]).select(
        language.declared_language("html")
    )
    assert [row[0] for row in declared.collect()] == ["de", "fr", "es", None, None]


def test_accuracy_on_held_out_documents(spark, medium_sample):
    docs = spark.read.parquet(f"{medium_sample}/documents.parquet")
    trained_model = language.train_text_model(
        docs.filter("doc_id % 2 = 0"), examples_per_language=100
    )
    holdout_df = docs.filter("doc_id % 2 = 1").withColumns(
        {"url": lit(None), "declared": lit(None)}
    )
    result = language.identify_languages(holdout_df, trained_model, ["lang"]).collect()
    assert sum(row.language == row.lang for row in result) >= 0.97 * len(result)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert (
        language.identify_languages(table(spark, SCHEMA, []), model, ["name"]).collect()
        == []
    )
    empty_model = language.train_text_model(
        table(spark, "lang string, text string", [])
    )
    input_df = table(spark, SCHEMA, [("a", "some text", None, "en")])
    assert (
        language.identify_languages(input_df, empty_model, ["name"]).first().language
        == language.UNDETERMINED
    )
