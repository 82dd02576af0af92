"""The URL filter: parsing, rules, and the model's accuracy on unseen hosts. All URLs are made up for the test."""

import re

import numpy as np
import pytest

from kinledger.llm.url_filter import (
    NUM_BUCKETS,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import documents, get_physical_plan, prose
from tests.support import assert_same_rows, to_tuples

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "test"),
    UrlRule("block", "shop.test", "/cart"),
    UrlRule("allow", "a.tie.test", "/"),
    UrlRule("block", "tie.test", "/xy"),
]


def made_up(n: int) -> tuple[str, bool]:
    """Return a synthetic ``(url, blocked)`` pair. Every tenth URL has a blocked keyword in its host or path."""
    site, page = (re.sub("[ ,.]+", "", prose(seed, 2)) for seed in (n, -n))
    host_keyword = "jackpot" * (n % 20 == 0)
    path_keyword = "/warez" * (n % 20 == 10)
    return f"https://{site}{host_keyword}.example{path_keyword}/{page}", n % 10 == 0


@pytest.fixture(scope="module")
def weights(spark) -> np.ndarray:
    edge_cases = [
        (None, True),
        ("http://x.example/", None),
        ("", False),
        ("both", True),
        ("both", False),
    ]
    return train_url_model(
        documents(spark, [*map(made_up, range(1_000)), *edge_cases], LABELLED),
        most_urls=800,
    )


def test_model_classifies_unseen_urls(spark, weights):
    pages_df = documents(
        spark, [(n, made_up(n)[0]) for n in range(1_000, 1_400)], PAGES
    )
    blocked_ids = {
        row.page_id
        for row in classify_urls(pages_df, weights).where("verdict = 'block'").collect()
    }
    assert len(blocked_ids ^ set(range(1_000, 1_400, 10))) <= 2


def test_parses_urls_and_applies_rules(spark):
    cases = {
        "HTTP://WWW.Shop.TEST/cart/A?b=/c#d": (
            "www.shop.test",
            "/cart/A",
            "shop.test/cart",
            "block",
        ),
        "http://shop.test/Cart": ("shop.test", "/Cart", "test/", "allow"),
        "http://workshop.test/cart": ("workshop.test", "/cart", "test/", "allow"),
        "http://a.tie.test/xyz": ("a.tie.test", "/xyz", "tie.test/xy", "block"),
        "http://shop.test?to=http://b.test/": ("shop.test", "", None, "allow"),
        "x://\xc9.test:80/a\nb#": ("\xc9.test:80", "/a\nb", None, "allow"),
        f"://test/{'long' * 50_000}": ("test", f"/{'long' * 50_000}", "test/", "allow"),
        "shop.test/cart": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(
        spark, [(page_id, url) for url in cases for page_id in (None, 1, 1)], PAGES
    )
    expected = [
        (page_id, *outcome, 0.5)
        for outcome in cases.values()
        for page_id in (None, 1, 1)
    ]
    assert_same_rows(
        classify_urls(pages_df, np.zeros(NUM_BUCKETS + 1), RULES), expected
    )


def test_rule_overrides_model_without_python_udfs_or_shuffles(spark, weights, capsys):
    url_expr = (
        "concat('http://jackpot.', IF(id = 0, 'test', 'example'), '/warez/') AS url"
    )
    pages_df = spark.range(2).selectExpr("id AS page_id", url_expr)
    classified_df = classify_urls(pages_df, weights, RULES)
    assert to_tuples(classified_df.select("verdict")) == [("allow",), ("block",)]
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|from_json",
        get_physical_plan(classified_df, capsys),
    )


def test_handles_empty_input_and_single_class_labels(spark, weights):
    assert classify_urls(documents(spark, [], PAGES), weights).isEmpty()
    for labelled_rows in ([], [made_up(0)]):
        assert not train_url_model(documents(spark, labelled_rows, LABELLED)).any()
