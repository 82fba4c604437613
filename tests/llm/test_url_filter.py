"""Tests for URL filtering. All URLs and pages are synthetic."""

import math
from itertools import pairwise, product

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import rows, values
from tripflow.llm import url_filter
from tripflow.llm.recipe import URL_RULES
from tripflow.llm.segmentation import Segmenter
from tripflow.llm.url_filter import Rule, RuleSet, filter_urls
from tripflow.operators.frames import create_small_frame

BENIGN_WORDS = "garden river museum school bakery roads city news".split()
SPAM_WORDS = "lucky bonus spin".split()


def pages(spark, urls, html=None):
    records = [(page_id, url, html) for page_id, url in enumerate(urls)]
    return create_small_frame(
        spark, records, {"page_id": "bigint", "url": "string", "html": "string"}
    )


def train_classifier(pages_df):
    segmenter = url_filter.train_segmenter(pages_df)
    labelled_df = url_filter.label_by_seed_words(pages_df, segmenter)
    return url_filter.train_url_classifier(labelled_df, segmenter)


@pytest.fixture(scope="module")
def classifier(spark):
    urls = [f"http://{a}{b}.test/news" for a, b in product(BENIGN_WORDS, BENIGN_WORDS)]
    urls += [
        f"http://{a}{b}.test/bonus"
        for a, b in product(SPAM_WORDS, ["casino", "poker", "bets"])
    ]
    urls += ["http://rivercasino.test/"] * 500 + [None, "nonsense"]
    html = f"<p>{' '.join(BENIGN_WORDS + SPAM_WORDS)}</p><script>luckyspin</script>"
    return train_classifier(with_conflicting_columns(pages(spark, urls, html)))


def test_segmenter_finds_lowest_cost_split():
    segmenter = Segmenter({"a": 5, "ab": 3, "b": 1, "ba": 4, "aba": 2, "bb": 1})

    def cost(words):
        return sum(segmenter.costs.get(word, math.inf) for word in words)

    for name in map("".join, product("ab", repeat=6)):
        boundaries = (
            [i for i in range(1, 6) if mask >> (i - 1) & 1] for mask in range(32)
        )
        splits = [
            [name[a:b] for a, b in pairwise([0, *offsets, 6])] for offsets in boundaries
        ]
        assert "".join(segmenter.split(name)) == name
        assert cost(segmenter.split(name)) == pytest.approx(min(map(cost, splits)))
    assert segmenter.split("abaxyzaba") == ["aba", "xyz", "aba"]
    assert segmenter.split("") == []


def test_unseen_urls_are_classified_by_tokens(spark, classifier):
    expected = {
        "http://bestcasinoqq.test/": "block",
        "http://luckyspin.test/": "block",
        "http://qq.test/bonusbonus": "block",
        "http://roads.test/": "allow",
        "http://river.test/": "allow",
        "http://citygardenschool.test/news": "allow",
    }
    result_df = filter_urls(pages(spark, expected), classifier)
    assert dict(rows(result_df, "url", "verdict")) == expected


def test_longest_matching_rule_takes_precedence(spark, classifier):
    long_host = "a" * 20_000 + ".net"
    expected = [
        (
            "HTTP://Casino.Example.NET/en/A?b/#c",
            "casino.example.net",
            "/en/A",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("x://a.org/fr/://b.net/", "a.org", "/fr/://b.net/", "org/fr/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://É.planet/", "É.planet", "/", None),
        (f"://{long_host}/", long_host, "/", "net/"),
        *[(url, "", "", None) for url in ("example.net/en/", "", None, None)],
    ]
    pages_df = with_conflicting_columns(pages(spark, [url for url, *_ in expected]))
    result_df = filter_urls(pages_df, classifier, URL_RULES)
    assert rows(result_df, "page_id", "url", "host", "path", "rule", "verdict") == [
        (page_id, *row, "block" if row[3] == "net/" else "allow")
        for page_id, row in enumerate(expected)
    ]


def test_block_rule_takes_precedence_on_tie():
    rules = RuleSet(
        [Rule("allow", "a.test"), Rule("block", "a.test"), Rule("allow", "test", "/x")]
    )
    assert rules.longest_fit("a.test", "/x").verdict == "block"


@pytest.mark.parametrize("urls", [[], [None, "http://garden.test/"]])
def test_allows_all_urls_when_trained_without_spam_examples(spark, urls):
    result_df = filter_urls(pages(spark, urls), train_classifier(pages(spark, urls)))
    assert values(result_df, "verdict") == ["allow"] * len(urls)
