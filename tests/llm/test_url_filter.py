from pyspark.sql import functions as F

from reshelve.llm.bloom import flag_bloom_matches
from reshelve.llm.url_filter import Rule, canonical_url, classify_urls
from tests.llm.corpus import frame, sorted_tuples
from tests.support import evaluate, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]


def create_pages_df(spark, urls):
    return frame(spark, [(None, url) for url in urls], PAGES_SCHEMA)


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "a" * 200_000
    expected = [
        (
            "HTTP://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
            False,
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
            False,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow", False),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow", True),
        ("http://example.com?to=/en/", "example.com", "", None, "allow", False),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow", False),
        ("a\n://É.org/x\ny://z", "É.org", "/x\ny://z", None, "allow", False),
        (
            "https://www.example.org/bad/?utm_source=x",
            "www.example.org",
            "/bad/",
            None,
            "block",
            True,
        ),
        ("https://example.org/bad?page=2", "example.org", "/bad", None, "allow", False),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            None,
            "block",
            True,
        ),
        *(
            (url, "", "", None, "allow", False)
            for url in (None, None, "", "example.com/en/", "http://")
        ),
    ]
    blocklist = ["http://example.org/bad"] * 2 + [
        "http://example.com/EN",
        f"http://example.org{long_path}",
    ]
    blocklist += [None, "", "http://"]
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]),
        RULES,
        create_pages_df(spark, blocklist),
    )
    assert collect_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict", "listed"
    ) == sorted_tuples(expected)


def test_url_variants_normalize_to_same_canonical_url(spark):
    variants = [
        "http://example.org/a/b?x=1&y=2",
        "https://me@WWW.example.org.:443/a//b/?y=2&gclid=7&&x=1#top",
    ]
    assert evaluate(spark, canonical_url, variants) == ["example.org/a/b?x=1&y=2"] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).withColumn("url_hash", F.xxhash64("id"))
    candidates_df = flag_bloom_matches(
        hashes_df, hashes_df.filter("id < 10000"), F.col("url_hash")
    ).filter("possible")
    hit_counts = dict(candidates_df.groupBy(F.col("id") < 10_000).count().collect())
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 100


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(
    spark, as_if_large
):
    urls = [f"http://example.org/{n}" for n in range(900)] + [
        "http://example.org/0"
    ] * 450
    classified_df = classify_urls(
        create_pages_df(spark, urls),
        [],
        create_pages_df(spark, urls[:900:3]),
        bits_per_url=0.1,
    )
    assert collect_sorted_tuples(classified_df, "url", "listed") == sorted_tuples(
        (url, url in urls[:900:3]) for url in urls
    )


def test_handles_empty_pages_or_blocklist(spark):
    single_url_df = create_pages_df(spark, ["http://example.org/"])
    empty_df = create_pages_df(spark, [])
    assert collect_sorted_tuples(
        classify_urls(single_url_df, RULES, empty_df), "verdict"
    ) == [("allow",)]
    assert collect_sorted_tuples(classify_urls(empty_df, RULES, single_url_df)) == []
