"""A folder of CSV files goes through fetching and embedding into both stores."""
from sitevec.sources.csv_files import csv_file_lines

EMPTY = (
    "id string, vector array<double>, metadata struct<company_name:string,company_website:string,employee_size:string,location:string>",
    "id string, company_name string, company_website string, employee_size string, location string",
)


def _fetch(url):
    """Made-up websites: 'down' never answers and 'short' has little text."""
    if "down" in url:
        raise TimeoutError("no answer")
    return 200, "<p>Hi</p>" if "short" in url else f"<p>{url} " + "sells pumps " * 20 + "</p>"


def _model(texts):
    return [[3.0, 4.0] + [0.0] * 1534 for _ in texts]


def test_lines_are_numbered_over_splits(spark, tmp_path):
    (tmp_path / "7.csv").write_text("".join(f"line {k}\n" for k in range(1, 501)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = csv_file_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_id, r.line_no, r.line) for r in rows) == [(7, k, f"line {k}") for k in range(1, 501)]


def test_numbering_moves_no_lines(spark, tmp_path):
    for name in range(20):
        (tmp_path / f"{name}.csv").write_text("".join(f"{name}: {k}\n" for k in range(1, 31)))
    lines = csv_file_lines(spark, str(tmp_path))
    assert sorted((r.file_id, r.line_no, r.line) for r in lines.collect()) == [(n, k, f"{n}: {k}") for n in range(20) for k in range(1, 31)]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and not [step for step in plan.splitlines() if "Sort [" in step and "_at" in step]
