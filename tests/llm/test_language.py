import pytest
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from ordermill.llm import queries
from ordermill.llm.language import (
    identify_document_languages,
    identify_languages,
    train_text_model,
)
from ordermill.llm.standard import is_held_out, read_table
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

LABELLED = "lang string, text string"
PAGES = "page_id long, url string, html string"
TEXTS_BY_LANGUAGE = {
    "de": "Über den Wiesen zieht sich der Nebel zurück, und die Kühe schauen nicht einmal auf.",
    "en": "The fog withdraws from the meadows, and the cows do not even bother with looking up.",
    "fr": "Le brouillard se retire des prés, et les vaches ne lèvent même pas les yeux au ciel.",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_text_model(
        create_documents_df(
            spark,
            [*TEXTS_BY_LANGUAGE.items(), (None, "unlabelled"), ("EN", None)],
            LABELLED,
        )
    )


def languages(spark, model, rows) -> dict:
    return dict(
        identify_languages(create_documents_df(spark, rows, PAGES), model)
        .select("page_id", "lang")
        .collect()
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, either_join, model
):
    sites = {
        "big.example": ("en", 200),
        "www.shop.test": ("de", 60),
        "fr.shop.test": ("fr", 30),
    }
    sites["a.fr.test"] = "fr", 20
    crawl = [
        (0, f"https://{host}/", TEXTS_BY_LANGUAGE[lang])
        for host, (lang, num_pages) in sites.items()
        for _ in range(num_pages)
    ]
    cases = {
        "text over all else": (
            "http://big.example",
            f"<html lang=en>{TEXTS_BY_LANGUAGE['fr']}<style>{TEXTS_BY_LANGUAGE['en'] * 9}",
            "fr",
        ),
        "markup over the crawl": (None, "<HTML class=x LANG='de-AT'>12", "de"),
        "a meta tag": (None, '<meta content="fr" http-equiv="Content-Language">', "fr"),
        "host over domain": ("HTTPS://user@FR.shop.test:80/de", None, "fr"),
        "domain over suffix": ("http://new.fr.test", "", "fr"),
        "suffix over the crawl": ("http://unseen.test", "", "de"),
        "the crawl": ("no address", "<html lang=xx>", "en"),
    }
    rows = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases.values(), 1)
    ]
    predictions = languages(spark, model, crawl + rows)
    assert {case: predictions[n] for n, case in enumerate(cases, 1)} == {
        case: row[2] for case, row in cases.items()
    }


def test_downweights_language_declared_on_every_page(spark, model):
    crawl = [(0, None, f'<html lang="en">{TEXTS_BY_LANGUAGE["de"]}')] * 100
    assert languages(spark, model, [*crawl, (1, None, '<html lang="en">')])[1] == "de"


def test_document_without_letters_falls_back_to_source_language(spark, model):
    rows = (
        [(0, TEXTS_BY_LANGUAGE["fr"], "gazette")] * 30
        + [(0, TEXTS_BY_LANGUAGE["en"], None)] * 60
        + [(*row, "gazette") for row in EDGE_CASE_ROWS]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows, "doc_id long, text string, source string")
    )
    assert collect_multiset(
        identify_document_languages(docs, model).filter("doc_id IN (1, 2, 3)"), "lang"
    ) == {("fr",): 3}


def test_handles_edge_cases_ties_and_empty_input(spark, model):
    rows = [(doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (0, "//", "<script <!-- <html " * 50_000)
    ]
    result = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows, PAGES)), model
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.lang in TEXTS_BY_LANGUAGE and 0.33 < row.probability <= 1 for row in result
    )
    assert languages(spark, model, [(1, None, None)]) == {1: "de"}
    assert languages(spark, model, []) == {}
    assert languages(
        spark,
        train_text_model(create_documents_df(spark, [], LABELLED)),
        [(1, None, "text")],
    ) == {1: "und"}


def test_identifies_sample_pages_without_lang_attribute(spark, sample):
    pages = read_table(spark, str(sample), "pages")
    lang_pattern = r'<html lang="(\w+)">'
    ground_truth = pages.select(
        "page_id", regexp_extract("html", lang_pattern, 1).alias("truth")
    )
    model = train_text_model(read_table(spark, str(sample), "documents"))
    predictions = identify_languages(
        pages.withColumn("html", regexp_replace("html", lang_pattern, "<html>")), model
    )
    outcomes = collect_multiset(
        predictions.join(ground_truth, "page_id").select(col("lang") == col("truth"))
    )
    assert outcomes[False,] < 0.03 * outcomes[True,]


def test_identifies_held_out_sample_documents(spark, sample):
    ground_truth = (
        read_table(spark, str(sample), "documents")
        .filter(is_held_out())
        .selectExpr("doc_id", "lang AS truth")
    )
    outcomes = collect_multiset(
        queries.identified_languages(spark, str(sample))
        .join(ground_truth, "doc_id")
        .selectExpr("lang = truth")
    )
    assert outcomes[False,] < 0.03 * outcomes[True,]
