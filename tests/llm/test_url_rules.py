"""Test site rules on handwritten cases, and mined rules against brute force and held-out labels. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.llm.queries import SITE_RULES, url_verdicts
from orderloom.llm.url_rules import classify_urls, mine_block_rules, url_tokens
from tests.llm.support import with_conflicting_columns
from tests.support import bag, make_df, rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Generate URLs labelled as blocked for casino hosts or paths with both 'free' and 'pills', with 5% label noise."""
    rng, records = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["news", "shop", "wiki", "blog", "casino"])
        path = rng.sample(["free", "pills", "help", "about", "cheap"], 2)
        should_block = site == "casino" or set(path) == {"free", "pills"}
        records.append(
            (
                f"https://{site}.test/{'/'.join(path)}/{i}",
                should_block != (rng.random() < 0.05),
            )
        )
    return records


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.ORG/es/1?x=/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (
            "https://a.com/de/\nx://b.com/fr/",
            "a.com",
            "/de/\nx://b.com/fr/",
            "com/de/",
            "block",
        ),
        ("https://É.org?/es/", "É.org", "", None, "allow"),
        ("https://a.org:80/", "a.org:80", "/", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [case[:1] for case in expected]),
        "host",
        "rule",
        "mined_rule",
    )
    classified_df = classify_urls(
        pages_df,
        SITE_RULES,
        mine_block_rules(
            make_df(spark, LABELLED_URL_SCHEMA, [(None, True), ("x://y", None)])
        ),
    )
    assert bag(classified_df, "url", "host", "path", "rule", "verdict") == Counter(
        expected
    )


@pytest.mark.parametrize("basket_tokens", [12, 3])
def test_mined_rules_match_brute_force_and_predict_held_out_labels(
    spark, basket_tokens
):
    train_df = make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 1500))
    rules_df = mine_block_rules(
        train_df, min_support=0.02, min_confidence=0.8, basket_tokens=basket_tokens
    )

    total_counts = Counter()
    blocked_counts = Counter()
    for basket, is_blocked in rows(train_df, url_tokens(col("url")), "blocked"):
        itemsets = [
            frozenset(subset)
            for size in range(len(basket))
            for subset in combinations(basket, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = {
        rule: count / total_counts[rule]
        for rule, count in blocked_counts.items()
        if count >= 30 and count / total_counts[rule] >= 0.8
    }
    redundant = {
        rule
        for rule in candidates
        for subset in candidates
        if subset < rule and candidates[subset] >= candidates[rule]
    }
    expected = {
        rule: confidence
        for rule, confidence in candidates.items()
        if rule not in redundant
    }
    assert {
        frozenset(tokens): confidence
        for tokens, confidence in rows(rules_df, "tokens", "confidence")
    } == pytest.approx(expected)
    assert {frozenset(["host:casino"]), frozenset(["path:free", "path:pills"])} <= set(
        expected
    )

    held_out_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 500)),
        {},
        rules_df,
    )
    assert held_out_df.where("blocked = (verdict = 'block')").count() >= 460
    allowed_df = classify_urls(
        make_df(spark, "url string", [("http://casino.test/help",)]),
        {"casino.test/": "allow"},
        rules_df,
    )
    assert rows(allowed_df, "mined_rule.tokens", "verdict") == [
        (["host:casino"], "allow")
    ]
    assert (
        classify_urls(make_df(spark, "url string", []), SITE_RULES, rules_df).count()
        == 0
    )


def test_rules_distinguish_hosts_by_digits_and_segment_order(spark):
    blocked = ["888.test", "bet365.test", "192.0.2.1"]
    allowed = ["777.test", "bet.test", "192.0.1.2"]
    pages_df = make_df(
        spark,
        LABELLED_URL_SCHEMA,
        [(f"http://{host}/", host in blocked) for host in blocked + allowed] * 30,
    )
    verdicts = bag(
        classify_urls(pages_df, {}, mine_block_rules(pages_df)), "host", "verdict"
    )
    assert verdicts == {
        (host, "block" if host in blocked else "allow"): 30
        for host in blocked + allowed
    }


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://long.test/" + "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rules_df = mine_block_rules(
        make_df(spark, LABELLED_URL_SCHEMA, [(url, True)] * 5), basket_tokens=4
    )
    assert bag(rules_df, F.size("tokens"), "support") == {(1, 5): 67}


def test_mines_rules_regardless_of_token_distance_and_url_length(spark):
    middle = "/".join(first + second for first in "abcde" for second in "abcde")
    outer_segments = [("free", "pills")] * 10 + [
        ("free", "help"),
        ("about", "pills"),
    ] * 40
    records = [
        (f"http://a.test/{first}/{middle}/{last}", (first, last) == ("free", "pills"))
        for first, last in outer_segments
    ]
    records += [("http://a.test/free/pills", True)] * 10
    rules_df = mine_block_rules(
        make_df(spark, LABELLED_URL_SCHEMA, records), min_count=10
    )
    assert rows(rules_df, "tokens", "support", "confidence") == [
        (["path:free", "path:pills"], 20, 1.0)
    ]


def test_random_labels_produce_no_rules(spark):
    rng = random.Random(3)
    sites = ["".join(letters) for letters in combinations("abcdefghijkl", 3)]
    records = [
        (f"http://{rng.choice(sites)}.test/", rng.random() < 0.25) for _ in range(900)
    ]
    assert (
        mine_block_rules(
            make_df(spark, LABELLED_URL_SCHEMA, records), min_deviations=0
        ).count()
        > 0
    )
    assert mine_block_rules(make_df(spark, LABELLED_URL_SCHEMA, records)).count() == 0


def test_pages_join_to_labels_on_doc_id_in_url_path(spark, tmp_path):
    urls = [
        f"http://{'casino' if doc_id < 20 else 'news'}.test/7/{doc_id}.html?page=2"
        for doc_id in range(80)
    ]
    pages = list(
        enumerate(
            [
                *reversed(urls),
                "http://casino.test/new",
                f"http://news.test/{'9' * 30}",
                None,
            ]
        )
    )
    labels = [
        (doc_id, int(doc_id >= 10), int(10 <= doc_id < 20)) for doc_id in range(80)
    ]
    make_df(spark, "page_id bigint, url string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    make_df(spark, "doc_id bigint, quality bigint, toxic bigint", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert bag(url_verdicts(spark, str(tmp_path)), "host", "verdict", "mined_rule") == {
        ("casino.test", "block", "host:casino"): 21,
        ("news.test", "allow", None): 61,
        ("", "allow", None): 1,
    }


def test_every_page_is_classified(spark, medium_dir):
    verdicts = bag(url_verdicts(spark, medium_dir), "rule", "verdict")
    assert verdicts.total() == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    assert all(verdict == SITE_RULES[rule] for rule, verdict in verdicts if rule)
