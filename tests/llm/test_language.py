"""Test held-out language identification accuracy and the host and declared-language priors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, pages, generate_text, with_conflicting_columns
from tripmart.llm.language import (
    identify_languages,
    filter_by_language,
    extract_markup_language,
    train_language_model,
)
from tripmart.llm.queries import read_table

# Two synthetic languages, and a word that is equally likely in both.
SYLLABLES = {"aa": "ka to ri ne su", "bb": "wy zb qj fx vg"}
SHARED_WORD = "mom"


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        lang: generate_text(random.Random(1), 3000, syllables)
        for lang, syllables in SYLLABLES.items()
    }
    rows = [(0, text + f" {SHARED_WORD}" * 200, lang) for lang, text in texts.items()]
    return train_language_model(
        documents(spark, [*rows, (1, "x y", "cc"), (2, "kato", None)])
    )


def test_identifies_held_out_documents_from_text_alone(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    trained_model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    predictions_df = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), trained_model, keep=["lang"]
    )
    assert (
        predictions_df.agg(F.expr("avg(int(language = lang AND accepted))")).first()[0]
        > 0.97
    )


def test_ambiguous_text_falls_back_to_host_then_domain_then_suffix(spark, rng, model):
    hosts = {
        "www.one.xx": "aa",
        "www.two.xx": "aa",
        "www.big.yy": "bb",
        "aa.big.yy": "aa",
    }
    hosts |= {
        "m.big.yy": "bb",
        "news.big.yy": "bb",
        "www.odd.xx": "bb",
        "www.three.xx": "aa",
    }
    background_rows = [
        (0, generate_text(rng, 30, SYLLABLES[lang]), None, host)
        for host, lang in hosts.items()
    ] * 60
    expected = {
        "AA.big.yy:80": "aa",
        "new.odd.xx": "bb",
        "new.xx": "aa",
        "new.yy": "bb",
    }
    test_rows = [(1, SHARED_WORD, None, host) for host in expected]
    test_rows.append((1, generate_text(rng, 30, SYLLABLES["bb"]), None, "www.one.xx"))
    predictions_df = identify_languages(
        documents(spark, background_rows + test_rows),
        model,
        keep=["doc_id", "source"],
        host="source",
    )
    actual = dict(
        collect_sorted_rows(predictions_df.filter("doc_id = 1"), "source", "language")
    )
    assert actual == expected | {"www.one.xx": "bb"}


def test_declared_language_is_weighted_by_observed_accuracy(spark, rng, model):
    declarations = [("aa", "AA-x"), ("bb", "bb"), ("aa", "en"), ("bb", "en")]
    background_rows = [
        (0, generate_text(rng, 30, SYLLABLES[lang]), tag)
        for lang, tag in declarations
        for _ in range(80)
    ]
    test_rows = [
        (1, SHARED_WORD, "aa"),
        (2, SHARED_WORD, "bb_YY"),
        (3, SHARED_WORD, "en"),
    ]
    predictions_df = identify_languages(
        documents(spark, background_rows + test_rows), model, declared="lang"
    )
    first, second, third = collect_sorted_rows(
        predictions_df.filter("doc_id > 0"), "doc_id", "accepted", "language"
    )
    assert (first, second, third[:2]) == ((1, True, "aa"), (2, True, "bb"), (3, False))


def test_extracts_declared_language_from_markup(spark):
    expected = {
        "<HTML class=x LANG='pt-BR'>": "pt-BR",
        '<html xml:lang="de"><p lang="fr">': "de",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html data-lang="it"><p lang="fr">': None,
        None: None,
    }
    declared_df = pages(spark, ((None, html) for html in expected)).select(
        "html", extract_markup_language("html")
    )
    assert dict(declared_df.collect()) == expected


def test_filter_keeps_only_identified_rows_and_sets_language(spark, rng, model):
    valid_text = generate_text(rng, 30, SYLLABLES["aa"])
    long_text = generate_text(rng, 150_000, SYLLABLES["bb"])
    rejected = [
        (2, None),
        (3, ""),
        (4, "12 34 — !"),
        (5, "это другой алфавит совсем"),
        (1, "?"),
    ]
    rows = [
        (1, valid_text, "bb"),
        (1, valid_text, "bb"),
        (None, long_text, None, None),
        *rejected,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [
        (None, "bb"),
        (1, "aa"),
        (1, "aa"),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, wanted=["bb"]), "doc_id"
    ) == [(None,)]
    assert model.languages == ("aa", "bb", "und")


def test_model_trained_on_few_short_texts_accepts_them(spark):
    docs_df = documents(
        spark, [(1, "The cat sat on the mat.", "en"), (2, "Le chat dort ici.", "fr")]
    )
    filtered_df = filter_by_language(docs_df, train_language_model(docs_df))
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == [(1, "en"), (2, "fr")]


def test_untrained_model_returns_undetermined(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
    predictions_df = identify_languages(documents(spark, ["kato"]), untrained_model)
    assert collect_sorted_rows(predictions_df, "language", "accepted") == [
        ("und", False)
    ]
