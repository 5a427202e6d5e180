"""Upkeep jobs keep their laws on the stored tables and give the expected rows on small ones."""

import datetime as dt

import pytest

from sitevec.plans import upkeep, uploads
from tests.helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_period_is_the_latest_company(spark, folder):
    base = data_dir(folder)
    values = ["id", "company_name", "employee_size", "location"]
    last = upkeep.company_history(spark, base).where("valid_to is null").select(*values)
    latest = uploads.latest_company_per_website(spark, base).select(*values)
    assert sorted(map(str, last.collect())) == sorted(map(str, latest.collect()))


def test_repairing_twice_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.01")
    once = upkeep.repair_vector_store(spark, base, out_dir=str(tmp_path / "once"))
    assert once.count() == spark.read.parquet(f"{base}/index_vectors.parquet").count()
    folder = tmp_path / "again"
    once.write.parquet(str(folder / "index_vectors.parquet"))
    spark.read.parquet(f"{base}/catalog_rows.parquet").write.parquet(str(folder / "catalog_rows.parquet"))
    twice = upkeep.repair_vector_store(spark, str(folder), out_dir=str(tmp_path / "twice"))
    assert twice.where("status = 'repaired'").count() == 0
    assert once.select("id", "metadata").exceptAll(twice.select("id", "metadata")).count() == 0


def test_reasons_to_embed_again(spark, tmp_path):
    # Made-up pages: day of the fetch, and the letter that fills the page.
    pages = [("same", 1, "a"), ("changed", 1, "a"), ("changed", 5, "b"), ("new", 1, "a"), ("late", 5, "a"), ("empty", 1, "")]
    rows = [(str(n), "r", url, 1, dt.datetime(2024, 1, day), 1, 200, None, fill * 100) for n, (url, day, fill) in enumerate(pages)]
    schema = "attempt_id string, request_id string, url string, attempt int, started_at timestamp, elapsed_ms int, http_status int, error string, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "page_fetches.parquet"))
    done = [(url, dt.datetime(2024, 1, 3), [1.0]) for url in ("same", "changed", "late")] + [("new", dt.datetime(2024, 1, 3), None)]
    spark.createDataFrame(done, "website string, created_at timestamp, embedding array<double>").write.parquet(
        str(tmp_path / "embedding_responses.parquet")
    )
    got = {r.url: (r.reason, r.text[0]) for r in upkeep.pages_to_reembed(spark, str(tmp_path)).collect()}
    assert got == {"changed": ("changed", "b"), "new": ("new", "a"), "late": ("unknown", "a")}
