"""Test URL rules and the templates learned from labels. All URLs are synthetic."""

import random

from sluicebox.llm.queries import URL_RULES
from sluicebox.llm.url_filter import classify_urls, has_suspect_word
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_column_function, assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, label boolean"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 50_000
    cases = {
        "HTTP://WWW.Example.com/en/X?q=/1": (
            "www.example.com",
            "/en/X",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/#/x": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/"),
        "http://example.com?next=/en/": ("example.com", "", None),
        "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None),
        f"http://trap.example.org{deep_path}": ("trap.example.org", deep_path, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = spark.createDataFrame(
        [(None, url, None) for url in [*cases, *cases]], PAGES_SCHEMA
    )
    result = classify_urls(with_conflicting_columns(pages_df), "label", URL_RULES)
    block_rules = {
        rule.host + rule.path for rule in URL_RULES if rule.verdict == "block"
    }
    expected = [
        (*case, "block" if case[2] in block_rules else "allow")
        for case in cases.values()
    ]
    assert_rows_equal(result.select("host", "path", "rule", "verdict"), expected * 2)


def test_templates_classify_unlabeled_urls_despite_noisy_labels(spark, cluster_like):
    rng, urls, should_block = random.Random(3), [], []
    for i in range(300):
        name = generate_text(i, 2).replace(" ", "-")
        language = ("de", "en", "fr")[i % 3]
        cases = {
            f"a.example/user/{name}/ads/{i}": True,
            f"a.example/user/{name}/profile": False,
            f"b.example/{language}/item-{i}.html": False,
            f"b.example/promo/{rng.getrandbits(128):032x}": True,
            f"c.example/promo/{rng.getrandbits(128):032x}": False,
        }
        urls += [f"https://{url}" for url in cases]
        should_block += cases.values()
    labels = [
        label != (rng.random() < 0.05) if rng.random() < 0.5 else None
        for label in should_block
    ]
    urls += ["https://lonely.example/1", "https://unlabelled.example/1"]
    labels, should_block = [*labels, True, None], [*should_block, False, False]

    pages_df = spark.createDataFrame(
        list(zip(range(len(urls)), urls, labels)), PAGES_SCHEMA
    )
    result = classify_urls(pages_df, "label").orderBy("page_id").collect()
    assert [row.verdict == "block" for row in result] == should_block
    assert {(row.host, row.template) for row in result[:-2]} == {
        ("a.example", "/user/*/ads/{n}"),
        ("a.example", "/user/*/profile"),
        ("b.example", "/{de..fr}/item-{n}.html"),
        ("b.example", "/promo/{id}"),
        ("c.example", "/promo/{id}"),
    }
    assert [round(row.purity, 3) for row in result[-2:]] == [0.778, 0.5]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(spark.createDataFrame([], PAGES_SCHEMA), "label").count() == 0


def test_has_suspect_word_matches_whole_words_only(spark):
    cases = {
        "http://x.example/Casinos/1": True,
        "http://alphabet.example/roads": False,
        None: None,
    }
    assert_column_function(spark, has_suspect_word, cases)
