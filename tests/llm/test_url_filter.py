import itertools
import re

import pytest

from loglake.llm.reports import URL_RULES
from loglake.llm.url_filter import ALLOW, BLOCK, Rule, Vocabulary, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, get_final_plan, make_df, rows_by_key


def run_url_filter(spark, urls, *columns, **options):
    """Classify URLs and return the given columns keyed by URL. All test URLs are fictitious."""
    pages_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url string")
    )
    return rows_by_key(classify_urls(pages_df, **options), "url", *columns)


def test_splits_host_and_path_at_first_delimiters(spark):
    expected = {
        "HTTP://WWW.Éxample.ORG/A/b?x=/y#z": ("www.Éxample.org", "/A/b"),
        "http://a.org?next=http://b.net/": ("a.org", ""),
        "http://user@a.org:80#/x": ("user@a.org:80", ""),
        "file:///etc/a\nb": ("", "/etc/a\nb"),
        "a.net/x": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert run_url_filter(spark, expected, "host", "path") == expected


def test_longest_matching_rule_overrides_vocabulary(spark):
    expected = {
        "http://a.net/x": ("net/", BLOCK),
        "http://net/": ("net/", BLOCK),
        "http://casino.example.net/en/1": ("example.net/en/", ALLOW),
        "http://myexample.net/en/1": ("net/", BLOCK),
        "http://example.net/EN/1": ("net/", BLOCK),
        "http://a.b.c.example.com/de/": ("example.com/de/", BLOCK),
        "http://example.com/de": (None, ALLOW),
        "http://planet/x": (None, ALLOW),
        "http://a.net": (None, ALLOW),
        "http://casino.org/en/": (None, BLOCK),
        None: (None, ALLOW),
    }
    assert (
        run_url_filter(spark, expected, "rule", "verdict", rules=URL_RULES) == expected
    )


def test_tied_rules_block_and_unknown_verdicts_raise(spark):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "a.org", "/")]
    assert run_url_filter(spark, ["x://a.org/"], "verdict", rules=rules) == {
        "x://a.org/": BLOCK
    }
    with pytest.raises(ValueError):
        run_url_filter(spark, [], "verdict", rules=[Rule("maybe", "a.org")])


def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(spark):
    expected = {
        "http://a.org/CASINO7": BLOCK,
        "http://a.org/%63asino": BLOCK,
        "http://a.org/occasinos": ALLOW,
        "http://essex-alphabets.org": ALLOW,
        "http://a.org/pills/pills/pills": ALLOW,
        "http://cheap-pills.org": BLOCK,
        "http://freebets.org": BLOCK,
        "http://a.org/free-farm-prize": ALLOW,
        "http://a.org/" + "free" * 50_000 + "bets": BLOCK,
    }
    assert run_url_filter(spark, expected, "verdict") == expected


def test_terms_match_brute_force_search(spark):
    terms = ["ab", "aba", "ba", "bb"]
    urls = ["".join(letters) for letters in itertools.product("ab-", repeat=6)]
    terms_regex = f"(?:{'|'.join(terms)})*"
    expected = {
        url: [
            t
            for t in terms
            if any(
                re.fullmatch(terms_regex + t + terms_regex, w) for w in url.split("-")
            )
        ]
        for url in urls
    }
    assert (
        run_url_filter(spark, urls, "terms", vocabulary=Vocabulary(terms, {}))
        == expected
    )


def test_preserves_duplicates_and_does_not_shuffle(spark):
    pages_df = make_df(spark, [("x://a",)] * 2, "url string")
    assert row_multiset(
        classify_urls(pages_df, vocabulary=Vocabulary([], {})), "verdict"
    ) == {ALLOW: 2}
    assert classify_urls(pages_df.limit(0)).collect() == []
    assert "Exchange" not in get_final_plan(classify_urls(pages_df))
