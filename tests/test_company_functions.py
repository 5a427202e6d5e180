"""Cleaning rules on the reference cases and edge cases, plus idempotence properties."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitevec.functions.company import bucket_employee_size, default_location, normalize_website, website_id
from sitevec.functions.text import collapse_whitespace

WEBSITES = [
    ("test1.com", "https://www.test1.com"),
    ("http://www.a.com/x/y", "https://www.a.com"),
    ("https://a.com/", "https://www.a.com"),
    ("blog.a.com", "https://www.blog.a.com"),
    ("www.www.a.com", "https://www.www.a.com"),
    ("WWW.A.com", "https://www.WWW.A.com"),
    ("HTTP://A.com/x", "https://www.HTTP:"),
    ("ftp://a.com", "https://www.ftp:"),
    ("a.com:8080/x", "https://www.a.com:8080"),
    ("a.com?q=1", "https://www.a.com?q=1"),
    ("a.com#top", "https://www.a.com#top"),
    ("//a.com", "https://www."),
    ("", "https://www."),
    (" padded.com ", "https://www. padded.com "),
]

SIZES = {
    "1-10": ["1-10", "10", "0", "-3", "+7", "007", "-0"],
    "11-50": ["11-50", "11", "50", " 45 ", "\u0664\u0665", "45\u00a0"],
    "51-200": ["51-200", "51", "200"],
    "201-500": ["201-500", "201", "500"],
    "500+": ["500+", "501", "1_000", "9" * 50, "\u0661\u0660\u0660\u0660"],
    "NA": ["", "10.0", "1e3", "1,000", "1__0", "501-1000", " 1-10", "unknown", "_1", "1_", "+-1", "- 5"],
}


def one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_websites(spark):
    got = one(spark, normalize_website, [w for w, _ in WEBSITES])
    assert got == [e for _, e in WEBSITES]


def test_sizes(spark):
    for label, values in SIZES.items():
        assert one(spark, bucket_employee_size, values) == [label] * len(values), label


def test_location(spark):
    assert one(spark, default_location, ["", None, " ", "USA"]) == ["NA", "NA", " ", "USA"]


def test_golden_id(spark):
    # The id of a website that was never cleaned is the hash of the value as given.
    got = one(spark, website_id, ["https://test.com"])
    assert got == ["396936bd0bf0603d6784b65d03e96dae90566c36b62661f28d4116c516524bcc"]


def test_collapse_whitespace(spark):
    cases = {" a\t\tb \u3000c \x1c": "a b c", "": "", "x": "x", "a\u200bb": "a\u200bb", " a\u00a0": "a"}
    assert one(spark, collapse_whitespace, list(cases)) == list(cases.values())


text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(
        normalize_website(F.col("v")).alias("w"),
        bucket_employee_size(F.col("v")).alias("s"),
        collapse_whitespace(F.col("v")).alias("c"),
    )
    twice = once.select(
        (normalize_website(F.col("w")) == F.col("w")).alias("w"),
        (bucket_employee_size(F.col("s")) == F.col("s")).alias("s"),
        (collapse_whitespace(F.col("c")) == F.col("c")).alias("c"),
    )
    assert all(all(r) for r in twice.collect())
