"""Visible text of pages: tags, comments, hidden elements, entities and whitespace."""

from pyspark.sql import functions as F

from sitevec.operators.html_text import html_to_text, page_text

CASES = {
    "a<b>b</b>": "a b",
    "<p>x</p><!-- y --><script>z</script>": "x",
    "<!DOCTYPE html><html><head><title>T &amp; U</title></head><body>b</body></html>": "T & U b",
    "<script>var s = '</p><b>';</script>after": "after",
    "<style>p > a { }</style>kept": "kept",
    '<a href="/x" data-rule="a>b">link</a>': "link",
    "a&nbsp;b &copy; &amp &lt;tag&gt;": "a b © & <tag>",
    "<template><p>hidden</p></template>shown": "shown",
    "<nav>Home</nav><footer>Foot</footer>": "Home Foot",
    "1<2 and 3>2": "1<2 and 3>2",
    "": "",
    "  \t\n ": "",
    "<p> em space　</p>": "em space",
}


def test_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "html string")
    got = [r[0] for r in df.select(html_to_text(F.col("html"))).collect()]
    assert got == list(CASES.values())


def test_null_page(spark):
    df = spark.createDataFrame([(None,)], "html string")
    assert df.select(html_to_text(F.col("html"))).collect()[0][0] is None


def test_text_nodes_are_joined_with_spaces():
    assert page_text("<div>a</div><div>b</div>") == "a b"


def test_fast_path_agrees_on_simple_pages(spark):
    from sitevec.operators.html_text import html_to_text_fast

    simple = ["a<b>b</b>", "<p>x</p><!-- y --><script>z</script>", "a&nbsp;b &copy; &amp &lt;tag&gt;", "<nav>Home</nav><footer>Foot</footer>"]
    df = spark.createDataFrame([(k,) for k in simple], "html string")
    fast = [r[0] for r in df.select(html_to_text_fast(F.col("html"))).collect()]
    assert fast == [CASES[k] for k in simple]


def test_fast_path_agreement_on_stored_pages(spark):
    from sitevec.operators.html_text import html_to_text_fast
    from tests.helpers import data_dir

    pages = spark.read.parquet(f"{data_dir('sf0.01')}/page_fetches.parquet").where("http_status = 200 and html is not null")
    both = pages.select(html_to_text(F.col("html")).alias("a"), html_to_text_fast(F.col("html")).alias("b"))
    rows = both.collect()
    same = sum(r.a == r.b for r in rows)
    # The fast path is an approximation; the stored pages are well formed enough for it.
    assert same >= 0.95 * len(rows)


def test_tags_that_do_not_close():
    assert page_text("a<script/>b</script>c") == "a c"
    assert page_text("a</b>b") == "ab"
    assert page_text("<p>a<!doctype html>b</p>") == "ab"
    assert page_text("<svg><title/></svg>a") == "a"
    assert page_text("a</p>b<br/>c") == "a b c"
