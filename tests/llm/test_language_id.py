"""Test how each signal affects language identification, using synthetic languages and hosts."""

import pytest
from pyspark.sql import functions as F

from aeromart.llm.language_id import identify_languages
from aeromart.llm.language_model import LanguageModel
from aeromart.llm.queries import corpus_languages, read_table
from aeromart.llm.web import declared_language, visible_text
from tests.llm.support import random_words, table, with_colliding_columns

SCHEMA = "name string, text string, declared string, host string"
AMBIGUOUS_LETTERS = "xyz"


def fake_german_text(seed: int, num_words: int = 50) -> str:
    return " ".join(random_words(seed, num_words, "abcd"))


def fake_french_text(seed: int, num_words: int = 50) -> str:
    return " ".join(random_words(seed, num_words, "efgh"))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (f"{fake_german_text(0, 2000)} {AMBIGUOUS_LETTERS}", "de"),
        (f"{fake_french_text(0, 2000)} {AMBIGUOUS_LETTERS}", "FR-ca"),
        (None, "es"),
        ("123", "es"),
        ("unlabelled", None),
    ]
    return LanguageModel.train(
        with_colliding_columns(table(spark, rows, "text string, lang string"))
    )


def run_language_id(spark, model: LanguageModel, rows: list[tuple]) -> list:
    docs = with_colliding_columns(table(spark, rows, SCHEMA))
    passthrough_cols = ["name", "salt"]
    return identify_languages(
        docs, model, docs.text, passthrough_cols, docs.declared, docs.host
    ).collect()


@pytest.fixture(scope="module")
def found(spark, model) -> dict:
    rows = [
        *[("voter", fake_german_text(n), "de", "www.one.test") for n in range(40)],
        *[("voter", fake_french_text(n), "fr", "fr.one.test") for n in range(20)],
        *[("voter", fake_french_text(n), "xx", "two.example") for n in range(20)],
        ("alone", AMBIGUOUS_LETTERS, None, None),
        ("declared", AMBIGUOUS_LETTERS, "fr-FR", ""),
        ("misdeclared", AMBIGUOUS_LETTERS, "xx", None),
        ("country", AMBIGUOUS_LETTERS, None, "new.fr"),
        ("suffix", AMBIGUOUS_LETTERS, None, "new.example"),
        ("domain", AMBIGUOUS_LETTERS, None, "new.one.test"),
        ("host", AMBIGUOUS_LETTERS, None, "user@FR.one.test:8080"),
        ("outvoted", fake_french_text(1, 100_000), "de", "www.one.test"),
        ("balance", fake_german_text(1), None, None),
        ("null", None, "de", "www.one.test"),
        ("empty", "", "de", None),
        ("digits", "12 + 34", "de", None),
        ("foreign", "совсем другие буквы", "de", None),
    ]
    predictions = run_language_id(spark, model, rows)
    assert len(predictions) == len(rows) and {row.salt for row in predictions} == {
        "salt"
    }
    return {row.name: row for row in predictions}


def test_model_includes_only_languages_with_alphabetic_training_text(model):
    assert model.languages == ["de", "fr"]


def test_tie_resolves_to_first_language(found):
    assert (found["alone"].language, found["alone"].confidence) == (
        "de",
        pytest.approx(0.5),
    )


@pytest.mark.parametrize(
    "name", ["declared", "misdeclared", "country", "suffix", "domain", "host"]
)
def test_metadata_resolves_ambiguous_text(found, name):
    assert found[name].language == ("de" if name == "domain" else "fr")
    assert found[name].confidence > 0.6


def test_unambiguous_text_overrides_metadata(found):
    assert (found["outvoted"].language, found["outvoted"].confidence) == ("fr", 1)


@pytest.mark.parametrize("name", ["null", "empty", "digits", "foreign"])
def test_unrecognized_text_has_null_language(found, name):
    assert (found[name].language, found[name].confidence) == (None, 0)


def test_empty_tables(spark, model):
    assert run_language_id(spark, model, []) == []
    empty_model = LanguageModel.train(table(spark, [], "text string, lang string"))
    assert [
        row.language
        for row in run_language_id(spark, empty_model, [("a", "ab", "de", "a.de")])
    ] == [None]


def test_extracts_declared_language_and_visible_text_from_html(spark):
    html = "<HTML class=a xml:lang='pt-BR'><script>x='</p>'</script><!-- no -->Sim&nbsp;é<style>"
    pages = table(spark, [(html,), ("<" * 100_000,)], "html string")
    actual = pages.select(
        declared_language(pages.html), visible_text(pages.html)
    ).collect()
    assert [(tag, text.split()) for tag, text in actual] == [
        ("pt-BR", ["Sim", "é"]),
        (None, ["<" * 100_000]),
    ]


def test_accuracy_on_held_out_documents(spark, medium, as_if_huge):
    docs = read_table(spark, medium, "documents")
    model = LanguageModel.train(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = identify_languages(
        held_out, model, docs.text, ["lang"], host=docs.source
    )
    assert (
        predictions.agg(
            F.avg(predictions.language.eqNullSafe(predictions.lang).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_corpus_languages_covers_all_documents_and_pages(spark, small):
    input_counts = [
        read_table(spark, small, name).count() for name in ("documents", "pages")
    ]
    counts_df = corpus_languages(spark, small).agg(
        *map(F.count, ("doc_id", "page_id", "language"))
    )
    assert list(counts_df.first()) == [*input_counts, sum(input_counts)]
