"""Jobs without reference SQL, checked against plain-Python versions over the stored tables."""

import json

import pyarrow.parquet as pq
import pytest

from sitevec.operators.html_text import page_text
from sitevec.plans import messages, pages
from tests.helpers import data_dir


def py_texts(base):
    fetches = pq.read_table(f"{base}/page_fetches.parquet").to_pylist()
    best = {}
    for f in fetches:
        if f["http_status"] != 200:
            continue
        key = (f["started_at"], f["attempt_id"])
        if f["url"] not in best or key > best[f["url"]][0]:
            best[f["url"]] = (key, f["html"])
    return {url: (None if html is None else " ".join(page_text(html).split())) for url, (_, html) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_min_text_filter(spark, scale):
    base = data_dir(scale)
    texts = py_texts(base)
    expect = sorted((u, t, len(t)) for u, t in texts.items() if t is not None and len(t) >= 100)
    got = sorted(tuple(r) for r in pages.min_text_filter(spark, base).collect())
    assert got == expect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scrape_company_pages(spark, scale):
    base = data_dir(scale)
    texts = py_texts(base)
    seen = {}
    for m in pq.read_table(f"{base}/queue_messages.parquet").to_pylist():
        if m["queue"] == "scrape":
            seen[m["message_id"]] = m["body"]
    expect = []
    fields = ["company_name", "company_website", "employee_size", "location"]
    for mid, body in seen.items():
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not all(isinstance(obj.get(k), str) for k in fields):
            continue
        text = texts.get(obj["company_website"])
        if text is not None and len(text) >= 100:
            expect.append((mid, *[obj[k] for k in fields], text))
    got = sorted(tuple(r) for r in messages.scrape_company_pages(spark, base).collect())
    assert got == sorted(expect)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scrape_outcomes(spark, scale):
    base = data_dir(scale)
    texts = py_texts(base)
    seen = {}
    for m in pq.read_table(f"{base}/queue_messages.parquet").to_pylist():
        if m["queue"] == "scrape":
            seen[m["message_id"]] = m["body"]
    fields = ["company_name", "company_website", "employee_size", "location"]
    expect = []
    for mid, body in seen.items():
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not all(isinstance(obj.get(k), str) for k in fields):
            expect.append((mid, "bad_message", None))
            continue
        text = texts.get(obj["company_website"])
        if text is None:
            expect.append((mid, "fetch_failed", None))
        else:
            expect.append((mid, "too_short" if len(text) < 100 else "scraped", len(text)))
    rows = messages.scrape_outcomes(spark, base).collect()
    got = sorted((r["message_id"], r["status"], r["n_chars"]) for r in rows)
    assert got == sorted(expect, key=lambda t: (t[0], t[1], t[2] or 0))
    assert all((r["reason"] is not None) == (r["status"] == "bad_message") for r in rows)


def test_message_encode_round_trips(spark):
    from sitevec.plans import uploads

    base = data_dir("odd")
    bodies = {(r.file_id, r.line_no): json.loads(r.body) for r in uploads.message_encode(spark, base).collect()}
    records = {
        (r.file_id, r.line_no): r.asDict()
        for r in uploads.clean_companies(spark, base).collect()
    }
    assert bodies.keys() == records.keys()
    for key, body in bodies.items():
        assert sorted(body) == ["company_name", "company_website", "employee_size", "location"]
        assert all(body[k] == records[key][k] for k in body)


def test_distinct_websites_estimate_within_two_percent(spark):
    from sitevec.plans import uploads

    base = data_dir("sf0.1")
    row = uploads.distinct_websites_approx(spark, base).collect()[0]
    exact = uploads.clean_companies(spark, base).select("company_website").distinct().count()
    assert row.n_records == uploads.clean_companies(spark, base).count()
    assert abs(row.n_websites - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_outcomes(spark, scale):
    base = data_dir(scale)
    texts = py_texts(base)
    urls = {f["url"] for f in pq.read_table(f"{base}/page_fetches.parquet").to_pylist()}
    expect = []
    for url in urls:
        text = texts.get(url)
        status = "fetch_failed" if text is None else ("too_short" if len(text) < 100 else "ok")
        expect.append((url, text, None if text is None else len(text), status))
    got = sorted((tuple(r) for r in pages.page_outcomes(spark, base).collect()), key=repr)
    assert got == sorted(expect, key=repr)
