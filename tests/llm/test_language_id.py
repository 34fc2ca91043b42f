"""Tests for language identification on held-out texts and the contribution of each signal."""

import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from shelfmill.llm import addresses, hierarchy, language_id
from shelfmill.llm.corpus import read_documents
from shelfmill.operators.relational import project
from shelfmill.sources.tables import read_table
from tests.llm.samples import SYLLABLES, documents, prose
from tests.support import make_df, collect_rows, values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, prose(seed, 300, lang), lang.upper())
        for lang in SYLLABLES
        for seed in range(9)
    ]
    return language_id.train_model(documents(spark, rows))


def page(host, declared, text):
    return f"https://{host}/", (
        f"<html lang='{declared}'><p>{text}" if declared else f"<p>{text}"
    )


def run_language_id(spark, model, pages):
    pages_df = make_df(spark, "pages", [(i, *fields) for i, fields in enumerate(pages)])
    result = language_id.identify_languages(
        language_id.extract_page_evidence(pages_df), model, "page_id"
    )
    return sorted(collect_rows(result), key=lambda row: row["page_id"])


def test_identifies_held_out_texts_and_pages(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    trained_model = language_id.train_model(docs.where("doc_id % 2 = 0"))
    held_out_df = docs.where("doc_id % 2 = 1").selectExpr(
        "lang AS truth", "text", "string(NULL) AS host", "string(NULL) AS declared"
    )
    pages_df = language_id.extract_page_evidence(read_table(spark, sample_dir, "pages"))
    eval_df = held_out_df.unionByName(
        project(pages_df, "text", "host", "declared", truth="declared")
    )
    predictions = values(
        language_id.identify_languages(eval_df, trained_model, "truth"), "truth", "lang"
    )
    assert sum(truth == lang for truth, lang in predictions) >= 0.98 * len(predictions)


def test_uses_metadata_for_empty_pages_and_text_for_long_pages(
    spark, model, no_broadcasts
):
    crawled_pages = [
        page(f"www.{lang}{site}.com", lang, prose(100 + seed, 50, lang))
        for lang in SYLLABLES
        for site in range(3)
        for seed in range(12 if lang == "en" else 8)
    ]
    expected = {
        page("www.fr1.com", None, ""): "fr",
        page("new.de2.com", None, ""): "de",
        page("unseen.fr", None, ""): "fr",
        page("unseen.org", "de-AT", ""): "de",
        page("other.org", "xx", ""): "en",
        page("www.en1.com", "en", prose(0, 200, "de")): "de",
        (None, None): "en",
    }
    predictions = run_language_id(spark, model, [*expected, *crawled_pages])
    assert [row["lang"] for row in predictions[: len(expected)]] == list(
        expected.values()
    )
    assert [row["text_lang"] for row in predictions[4:7]] == [None, "de", None]


def test_declared_language_is_weighted_by_observed_accuracy(spark, model):
    def compute_confidence(declared_lang_fn):
        crawled_pages = [
            page(f"{lang}{n}.com", declared_lang_fn(lang), prose(100 + n, 50, lang))
            for lang in SYLLABLES
            for n in range(60)
        ]
        return run_language_id(
            spark, model, [page("new.com", "en", ""), *crawled_pages]
        )[0]["confidence"]

    assert compute_confidence(lambda lang: lang) > 0.9
    assert compute_confidence(lambda lang: "en") < 0.45


def test_unseen_languages_are_not_misclassified(spark, sample_dir):
    trained_model = language_id.train_model(read_documents(spark, sample_dir))
    russian = "Сегодня утром мы долго гуляли по старому городу и говорили о книгах."
    japanese = "今朝は古い町を長い間散歩して、本について話しました。"
    italian = "Questa mattina abbiamo passeggiato a lungo per la città vecchia parlando di libri."
    pages = [page("a.ru", "ru", russian), page("b.de", "de", russian)]
    pages += [page("c.com", None, japanese), page("d.com", "it", italian)]
    assert [row["lang"] for row in run_language_id(spark, trained_model, pages)] == [
        "ru",
        *["und"] * 3,
    ]


def test_scoring_excludes_own_fold_and_training_ignores_junk_labels(spark):
    tags = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)]
    rows = [(n, prose(n, 50), "en") for n in range(40)] + [
        (None, "junk", tag) for tag in tags
    ]
    docs = documents(spark, rows + [(99, prose(1, 200, "de"), "de")] * 5)
    trained_model = language_id.train_model(docs)
    assert trained_model.languages == ["de", "en", "und"]
    hint_columns = {"host": "source", "declared": "source", "fold": language_id.FOLD}
    evidence_df = project(
        docs.where("doc_id IN (1, 99)"), "doc_id", "text", **hint_columns
    ).distinct()
    result = language_id.identify_languages(evidence_df, trained_model, "doc_id")
    assert values(result, "doc_id", "text_lang") == [(1, "en"), (99, "und")]


def test_confidence_matches_reference_product_of_four_terms(spark, model):
    def compute_likelihoods(text):
        normalized = b" ".join(text.encode().lower().split())
        trigrams = [
            int.from_bytes(normalized[i : i + 3]) for i in range(len(normalized) - 2)
        ]
        buckets = [trigram * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams]
        return np.exp(model.log_probabilities[2][buckets].sum(axis=0, dtype=float) / 3)

    def compute_posterior(mask, prior, strength):
        return (text_probs[mask].sum(axis=0) + strength * prior) / (
            mask.sum() + strength
        )

    rng = random.Random(4)
    sites = ["a.one.de", "b.one.de", "two.fr", "a.three.com"]
    hosts, declared = (
        np.array(rng.choices(options, k=60)) for options in (sites, ["en", "de", "xx"])
    )
    texts = [prose(n, n % 3, rng.choice(list(SYLLABLES)))[:5] for n in range(60)]
    with patch.object(hierarchy, "_strength", return_value=3.0):
        predictions = run_language_id(spark, model, map(page, hosts, declared, texts))

    domains, suffixes = (
        np.array([".".join(h.split(".")[n:]) for h in hosts]) for n in (-2, -1)
    )
    text_probs = np.array(
        [scores / scores.sum() for scores in map(compute_likelihoods, texts)]
    )
    base_rates = (text_probs.sum(axis=0) + 1 / len(model.languages)) / 61
    for n, row in enumerate(predictions):
        is_other_page = np.arange(60) != n
        is_same_host = hosts == hosts[n]
        domain_prior = compute_posterior(
            (domains == domains[n]) & ~is_same_host, base_rates, 3
        )
        weights = text_probs[n] * compute_posterior(
            is_same_host & is_other_page, domain_prior, 3
        )
        for hints in (declared, suffixes):
            hint_weights = 0.8 * (np.array(model.languages) == hints[n])
            hint_prior = (1 - hint_weights.sum()) * base_rates + hint_weights
            weights *= (
                compute_posterior((hints == hints[n]) & is_other_page, hint_prior, 20)
                / base_rates
            )
        assert row["lang"] == model.languages[weights.argmax()]
        assert row["confidence"] == pytest.approx(
            weights.max() / weights.sum(), rel=1e-4
        )


@pytest.mark.parametrize("n_copies", [2, 0])
def test_handles_long_duplicate_pages_and_empty_input(spark, model, n_copies):
    pages = [page("a.fr", "en", prose(1, 70_000, "de") + "<a " * 50_000)] * n_copies
    assert len(run_language_id(spark, model, pages)) == n_copies


def test_every_row_gets_a_language(corpus):
    rows, docs = corpus
    evidence_df = docs.drop("host").selectExpr(
        "*", "source AS host", "lang AS declared"
    )
    result = language_id.identify_languages(
        evidence_df, language_id.train_model(docs), "doc_id"
    )
    assert len(predictions := collect_rows(result)) == len(rows)
    assert all(row["lang"] and 0 < row["confidence"] <= 1 for row in predictions)


def test_untrained_model_returns_undetermined_and_ties_break_alphabetically(
    spark, model
):
    untrained_model = language_id.train_model(
        documents(spark, [(1, "text", None), (2, None, "en")])
    )
    assert (
        run_language_id(spark, untrained_model, [page("a.de", "de", "text")])[0]["lang"]
        == "und"
    )
    assert run_language_id(spark, model, [(None, None)])[0]["lang"] == "de"


def test_extracts_declared_language_and_strips_markup(spark):
    htmls = [
        '<HTML class=a xml:lang="fr-CA"><nav>menu</nav><!-- <p> -->a&amp;b<script>"</p>"</script>c',
        "<meta content='de' http-equiv=Content-Language><p lang=en>1 < 2<style>open",
    ]
    pages_df = make_df(
        spark, "pages", [(i, None, html) for i, html in enumerate(htmls)]
    )
    actual = values(
        language_id.extract_page_evidence(pages_df), "page_id", "declared", "text"
    )
    assert [(declared, text.split()) for _, declared, text in actual] == [
        ("fr-CA", ["a", "b", "c"]),
        ("de", ["1", "<", "2"]),
    ]


def test_parses_url_components(spark):
    expected = [
        (None, None, None, None, None),
        ("//localhost/a/", "localhost", None, None, "a"),
        (
            "HTTP://me@WWW.Site.Co.UK.:80/News/x",
            "www.site.co.uk",
            "site.co.uk",
            "uk",
            "News",
        ),
        ("https://a.b.site.com/page?x=/y/", "a.b.site.com", "site.com", "com", None),
        ("no address", None, None, None, None),
    ]
    urls_df = make_df(spark, {"url": "string"}, expected)
    host = addresses.host("url")
    parts = [
        host,
        addresses.domain(host),
        addresses.suffix(host),
        addresses.section("url"),
    ]
    assert (
        values(urls_df.selectExpr("url", *parts).toDF(*"abcde"), *"abcde") == expected
    )
