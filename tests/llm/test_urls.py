"""Tests for URL classification. All hostnames are fictitious."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftline.llm.queries import URL_RULES, url_verdicts
from driftline.llm.segmentation import count_words, most_probable_words
from driftline.llm.urls import UrlRule, classify_urls
from tests.comparing import assert_rows_equal
from tests.llm.corpus import stored, table

PAGE_SCHEMA = "page_id bigint, url string"
CORPUS = (
    "best casino deals lucky poker bonus city library garden news school town a an in no be "
    * 2
)


@pytest.fixture
def lexicon(spark):
    return count_words(table(spark, "text string", [(CORPUS.title(),), (None,), ("",)]))


def all_segmentations(text: str) -> list[list[str]]:
    return (
        [
            [text[:n], *rest]
            for n in range(1, len(text) + 1)
            for rest in all_segmentations(text[n:])
        ]
        if text
        else [[]]
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 9)),
)
def test_segmentation_maximizes_probability(text, counts):
    def score(words: list[str]) -> float:
        return sum(
            math.log(counts[word] / 200 if word in counts else (0.1 / 200) ** len(word))
            for word in words
        )

    words = most_probable_words(text, counts, 200)
    assert "".join(words) == text
    assert score(words) == pytest.approx(max(map(score, all_segmentations(text))))


def test_consecutive_unknown_letters_form_one_token():
    assert most_probable_words("bestxqzcasino", Counter(CORPUS.split()), 34) == [
        "best",
        "xqz",
        "casino",
    ]


def test_model_matches_naive_bayes_and_classifies_unseen_hosts_by_tokens(
    spark, lexicon
):
    hosts = {
        "block": [
            "luckycasino.bad",
            "bestpoker.bad",
            "casinobonus.bad",
            "casinobonus.bad",
        ],
        "allow": ["citylibrary.good", "gardennews.good", "bestschool.good"],
        None: ["pokerbonusdeals.test", "townlibrarynews.test", "xqz.test"],
    }
    urls = [
        (host, "/" if label else "/schoolgarden", label)
        for label in hosts
        for host in hosts[label]
    ]
    urls.append(("town.good", "/school/2", "allow"))

    def tokenize(host: str, path: str) -> list[tuple]:
        parts = [
            (field, part)
            for field, text in enumerate((host, path))
            for part in re.findall("[a-z]+", text)
        ]
        return [
            (field, word)
            for field, part in parts
            for word in most_probable_words(part, Counter(CORPUS.split()), 34)
        ]

    counts = {
        label: Counter(
            token
            for *url, url_label in urls
            if url_label == label
            for token in tokenize(*url)
        )
        for label in hosts
    }
    vocabulary = counts["block"] | counts["allow"]

    def log_joint(label: str, host: str, path: str) -> float:
        known_tokens = [token for token in tokenize(host, path) if token in vocabulary]
        likelihoods = (
            (counts[label][token] + 1) / (counts[label].total() + len(vocabulary))
            for token in known_tokens
        )
        return math.log(sum(url[2] == label for url in urls) + 1) + sum(
            map(math.log, likelihoods)
        )

    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(i, f"http://{host}{path}") for i, (host, path, _) in enumerate(urls)],
    )
    classified = classify_urls(
        pages_df, [UrlRule("block", "bad"), UrlRule("allow", "good")], lexicon
    ).toArrow()
    expected = [
        (i, log_joint("block", *url) - log_joint("allow", *url))
        for i, (*url, _) in enumerate(urls)
    ]
    assert {
        row["page_id"]: row["block_log_odds"] for row in classified.to_pylist()
    } == pytest.approx(dict(expected))
    predictions = {
        row["host"]: row["verdict"]
        for row in classified.to_pylist()
        if row["rule"] is None
    }
    assert predictions == {
        "pokerbonusdeals.test": "block",
        "townlibrarynews.test": "allow",
        "xqz.test": "allow",
    }


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark, lexicon):
    long_path = "casino" * 5000 + "/poker" * 20_000
    cases = [
        (1, None, "", "", None),
        (2, "", "", "", None),
        (3, "example.com/en/", "", "", None),
        (
            4,
            "HTTP://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
        ),
        (
            5,
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        (6, "http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        (7, "http://example.com/EN/", "example.com", "/EN/", "com/"),
        (8, "http://example.com?u=http://a.net/es/", "example.com", "", None),
        (9, "x://Ü.net:80/es/\n", "Ü.net:80", "/es/\n", None),
        (None, f"://net/fr/{long_path}", "net", f"/fr/{long_path}", "net/fr/"),
        (None, f"://net/fr/{long_path}", "net", f"/fr/{long_path}", "net/fr/"),
    ]
    classified = classify_urls(
        table(spark, PAGE_SCHEMA, [case[:2] for case in cases]), URL_RULES, lexicon
    ).toArrow()
    assert_rows_equal(
        classified.select(["page_id", "host", "path", "rule"]),
        [(case[0], *case[2:]) for case in cases],
    )
    valid_verdicts = {rule.name: [rule.verdict] for rule in URL_RULES} | {
        None: ["allow", "block"]
    }
    assert all(
        row["verdict"] in valid_verdicts[row["rule"]] for row in classified.to_pylist()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "http://casino.test/")]], ids=["no pages", "a page"]
)
def test_allows_all_urls_when_rules_and_lexicon_are_empty(spark, rows):
    classified_df = classify_urls(
        table(spark, PAGE_SCHEMA, rows),
        [],
        count_words(table(spark, "text string", [])),
    )
    assert_rows_equal(
        classified_df.select("rule", "verdict"), [(None, "allow")] * len(rows)
    )


def test_query_classifies_every_page_and_model_agrees_with_rules(spark, medium_dir):
    classified = url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in classified) == sorted(
        page["page_id"] for page in stored(medium_dir, "pages")
    )
    agrees_with_rule = [
        (row.block_log_odds > 0) == (row.verdict == "block")
        for row in classified
        if row.rule
    ]
    assert sum(agrees_with_rule) > 0.85 * len(agrees_with_rule)
