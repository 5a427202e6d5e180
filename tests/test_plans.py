"""Physical plans: cleaning, vector math and upserts stay in the JVM; scans prune and push down."""

import pytest

from sitevec.plans import embeddings, messages, pages, stores, uploads
from tests.helpers import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        uploads.clean_companies,
        uploads.latest_company_per_website,
        embeddings.l2_normalize,
        embeddings.latest_embedding_per_site,
        messages.vector_records,
        stores.store_consistency,
        stores.duplicate_vectors,
    ],
)
def test_no_python_in_jvm_jobs(spark, job):
    plan = physical(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = physical(embeddings.drop_failed_embeddings(spark, data_dir("sf0.01")))
    assert "IsNotNull(embedding)" in plan
    text_plan = physical(pages.html_to_text_job(spark, data_dir("sf0.01")))
    assert "EqualTo(http_status,200)" in text_plan and "IsNotNull(html)" in text_plan
    assert "ReadSchema: struct<attempt_id:bigint,url:string,http_status:int,html:string>" in text_plan
    queue_plan = physical(messages.collapse_whitespace_job(spark, data_dir("sf0.01")))
    assert "EqualTo(queue,embed)" in queue_plan
