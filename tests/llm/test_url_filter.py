import pytest
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    canonicalize_url,
    classify_urls,
    flag_listed_urls,
)
from tests.llm.corpus import assert_rows_equal

# All URLs in this file are synthetic test data.
RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def create_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def create_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        F.format_string("http://example.org/%d", "id").alias("url")
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" * 100_000 + "x"
    expected = [
        (
            "HTTP://M.Example.COM/en/1?x=/y#z",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com/listed", "example.com", "/listed", "com/", ALLOW),
        ("http://example.com?to=http://a.com/", "example.com", "", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("http://É.example.org/a\nb", "É.example.org", "/a\nb", None, ALLOW),
        ("https://www.example.org/bad/#top", "www.example.org", "/bad/", None, BLOCK),
        ("https://www.example.org/bad/#top", "www.example.org", "/bad/", None, BLOCK),
        (f"https://example.org{long_path}", "example.org", long_path, None, ALLOW),
        ("example.org/bad", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocked_url = "http://example.org/bad"
    blocklist_df = create_urls_df(
        spark,
        blocked_url,
        blocked_url,
        "http://example.com/listed",
        None,
        "",
        "example.org/bad",
    )
    classified_df = classify_urls(
        create_urls_df(spark, *(row[0] for row in expected)), blocklist_df, RULES
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_canonicalize_url(spark):
    expected = [
        (
            "https://u@WWW.Example.org.:443//a//B/?z=1&utm_id=x&a=2#f",
            "example.org/a/B?a=2&z=1",
        ),
        ("http://example.org:8080/?ref=x", "example.org:8080"),
        ("http://example.org/?referee=x", "example.org?referee=x"),
        ("mailto:nobody", None),
    ]
    urls_df = create_urls_df(spark, *(url for url, _ in expected))
    assert_rows_equal(urls_df.select("url", canonicalize_url(F.col("url"))), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(
        create_numbered_urls_df(spark, 3200), "url", n_blocks=100
    )
    assert (
        bloom.probe(create_numbered_urls_df(spark, 3200)).filter("possible").count()
        == 3200
    )
    assert (
        bloom.probe(create_numbered_urls_df(spark, 3200, 23_200))
        .filter("possible")
        .count()
        < 100
    )


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(spark):
    flagged_df = flag_listed_urls(
        create_numbered_urls_df(spark, 3000),
        create_numbered_urls_df(spark, 0, 3000, 3),
        max_blocks=1,
    )
    assert_rows_equal(
        flagged_df, [(f"http://example.org/{n}", n % 3 == 0) for n in range(3000)]
    )


def test_classifies_every_row_of_heavily_duplicated_url(spark):
    pages_df = (
        spark.range(2000)
        .toDF("page_id")
        .withColumn("url", F.lit("http://example.org/1"))
    )
    assert_rows_equal(
        classify_urls(pages_df, create_numbered_urls_df(spark, 5)).select("verdict"),
        [(BLOCK,)] * 2000,
    )


def test_handles_empty_inputs(spark):
    assert (
        classify_urls(create_urls_df(spark), create_numbered_urls_df(spark, 2)).count()
        == 0
    )
    assert_rows_equal(
        classify_urls(create_numbered_urls_df(spark, 1), create_urls_df(spark)).select(
            "verdict"
        ),
        [(ALLOW,)],
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(InvalidArgumentError):
        classify_urls(
            create_urls_df(spark), create_urls_df(spark), [UrlRule("deny", "org", "/")]
        )
