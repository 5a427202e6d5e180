"""The whole corpus pipeline on small made-up tables."""

import os
import random

from corpus_pipeline import STAGES, run
from tests.llm.helpers import documents, odd_rows, prose, row


def stored(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_all_stages_take_odd_rows_and_keep_good_texts(spark, scratch):
    rng = random.Random(1)
    good = {i: prose(rng, 200) for i in range(40)}
    rows = [row(i, text, f"site{i % 5}") for i, text in good.items()]
    rows += [row(100 + i, "# $ % & | < > " * 40 + str(i), "site1") for i in range(40)]
    labels = [(i, 1, 0) for i in good] + [(100 + i, 0, 0) for i in range(40)] + [(None, 1, None), (3, None, 0)]
    got = run(spark, stored(spark, os.path.join(scratch, "in"), rows + odd_rows(), labels)).collect()
    assert len(STAGES) == 5 and all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert len({r.doc_id for r in got} & set(good)) > 20 and not any(r.doc_id and 100 <= r.doc_id < 200 for r in got)


def test_empty_tables_go_through_all_stages(spark, scratch):
    assert run(spark, stored(spark, os.path.join(scratch, "in"), [], [])).count() == 0
