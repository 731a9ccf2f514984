"""Tests for URL rule matching on hand-written cases and for the classifier on unseen hostnames."""

from gaugewell.llm import queries
from gaugewell.llm.url_filter import RULE_SCHEMA, classify_urls, train_url_model
from tests.comparing import assert_rows_equal, to_pandas, to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

LONG_HOST = "a." * 20_000 + "net"
URL_VERDICT_CASES = [
    (
        "https://EXAMPLE.com/en/1?x=/es/",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.example.com/en/#top",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.net?to=http://b.net/es/", "example.net", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://NÉT/fr/", "nÉt", "/fr/", None, "allow"),
    ("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    (f"http://{LONG_HOST}/es/", LONG_HOST, "/es/", "net/es/", "block"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def make_labelled_urls():
    keywords_by_verdict = {
        "block": "casino poker viagra adult torrent jackpot tracker lottery payday",
        "allow": "news garden science museum forum school travel library weather recipes",
    }
    templates = [
        "https://{}.example.com/",
        "http://my{}.example.org/en/1",
        "http://example.net/{}-2",
    ]
    return [
        (template.format(keyword), verdict)
        for verdict, keywords in keywords_by_verdict.items()
        for keyword in keywords.split()
        for template in templates
    ]


def train_model(spark, rows):
    return train_url_model(spark.createDataFrame(rows, "url string, verdict string"))


def test_longest_matching_rule_takes_precedence(spark):
    page_ids = [None, 1, 1, *range(2, len(URL_VERDICT_CASES))]
    cases = list(zip(page_ids, URL_VERDICT_CASES[:2] + URL_VERDICT_CASES[1:]))
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    rules += [
        rules[0],
        ("net", "/fr/", "allow"),
        (None, "", "block"),
        ("com", "/en/x", None),
    ]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in cases]),
        spark.createDataFrame(rules, RULE_SCHEMA),
        train_model(spark, []),
    )
    assert_rows_equal(
        classified_df.drop("block_score"),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


def test_model_generalizes_to_unseen_hostnames(spark):
    blocked_hosts = "luckycasinos pokerstarz cheap-viagra4u adultcams torrentz megajackpots clicktracker"
    allowed_hosts = (
        "citynews gardening openscience historymuseum devforum schoolbooks travelguides"
    )
    hosts = blocked_hosts.split() + allowed_hosts.split()
    urls = [(n, f"http://{host}.example.org/en/{n}") for n, host in enumerate(hosts)]
    model = train_model(spark, make_labelled_urls())
    classified_df = classify_urls(
        pages(spark, urls), spark.createDataFrame([], RULE_SCHEMA), model
    )
    assert (
        list(to_pandas(classified_df).sort_values("page_id").verdict)
        == ["block"] * 7 + ["allow"] * 7
    )


def test_single_class_model_predicts_its_class_and_empty_input_returns_no_rows(spark):
    model = train_model(
        spark, [("http://a.example/", "block"), (None, "block"), ("x", None)]
    )
    rules_df = spark.createDataFrame([("example", None, "allow")], RULE_SCHEMA)
    classified_df = classify_urls(
        pages(spark, [(1, "http://b.example"), (2, "http://b.test")]), rules_df, model
    )
    assert to_sorted_tuples(classified_df, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]
    assert classify_urls(pages(spark, []), rules_df, model).isEmpty()
