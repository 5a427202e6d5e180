"""A job run again into the same folder leaves its tables as they were."""

import pytest

from sitevec.plans import messages, uploads
from tests.helpers import data_dir


@pytest.mark.parametrize(
    "job, table",
    [
        (messages.metadata_records, "catalog_stage"),
        (messages.index_company_vectors, "quarantine"),
        (uploads.message_encode, "scrape_queue"),
    ],
)
def test_rerun_doubles_nothing(spark, tmp_path, job, table):
    def sizes():
        result = job(spark, data_dir("sf0.001"), out_dir=str(tmp_path))
        return result.count(), spark.read.parquet(f"{tmp_path}/{table}").count()

    assert sizes() == sizes()
