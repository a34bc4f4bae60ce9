"""Tests for rule-based and vocabulary-based URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import lit

from marmita.llm import queries, queries_sql
from marmita.llm.url_filter import Rule, UrlVocabulary, drop_blocked, classify_urls
from tests.llm.support import assert_agrees_with_sql
from tests.support import physical_plan, table, collect_sorted_tuples

VOCABULARY = UrlVocabulary(
    strict=["bad", "link farm"], soft={"bet": 1.5, "free": 0.5, "win": 0.5}
)


def pages(spark, urls):
    df = table(spark, "page_id LONG, url STRING", enumerate(urls))
    return df.withColumns(
        dict.fromkeys(["host", "row", "findings", "verdict"], lit("extra"))
    )


def test_sample_verdicts_match_sql_without_reading_html_or_shuffling(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert "html" not in physical_plan(verdicts_df) and "Exchange" not in physical_plan(
        verdicts_df
    )
    assert_agrees_with_sql(verdicts_df, data_dir, queries_sql.URL_RULE_MATCHES)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.COM/en/bad?x#y": (
            "www.example.com",
            "/en/bad",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://bad.com?to=http://a.net/es/": ("bad.com", "", None, "block"),
        "://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://Ü.net:80/es/": ("Ü.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = classify_urls(pages(spark, cases), queries.URL_RULES, VOCABULARY)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())


def test_blocks_on_whole_word_match_of_one_strict_or_multiple_distinct_soft_terms(
    spark,
):
    cases = {
        "http://a.org/BAD7/bad": ("block", 2, 0),
        "http://a.org/%62ad": ("block", 1, 0),
        "http://link--farm.org": ("block", 1, 0),
        "http://badge.org/sinbad/alphabet-freedom": ("allow", 0, 0),
        "http://bet.org/bet/bet": ("allow", 0, 1),
        "http://free.org/win": ("allow", 0, 2),
        "http://free.org/?q=bet": ("block", 0, 2),
        "http://a.org/" + "x/" * 200_000 + "bad": ("block", 1, 0),
    }
    verdicts_df = classify_urls(pages(spark, cases), vocabulary=VOCABULARY)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            verdicts_df, "page_id", "verdict", "strict_hits", "soft_hits"
        )
    ] == list(cases.values())


def test_drop_blocked_blocks_on_tied_rules_and_preserves_duplicate_rows(spark):
    pages_df = pages(spark, ["http://a.org/", "http://b.org/"])
    rules = [Rule("allow", "a.org"), Rule("block", "a.org")]
    assert (
        collect_sorted_tuples(
            drop_blocked(pages_df.union(pages_df), rules, UrlVocabulary([], {}))
        )
        == collect_sorted_tuples(pages_df)[1:] * 2
    )
    assert classify_urls(pages(spark, [])).count() == 0


def test_rejects_soft_term_whose_weight_reaches_block_threshold():
    with pytest.raises(ValueError):
        UrlVocabulary([], {"bet": 2.0})
