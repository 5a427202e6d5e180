"""Record assembly from stored CSV lines, checked against Python's csv module."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitevec.sources.csv_records import bound_records, file_headers, records
from tests.csv_oracle import REQUIRED, read_files
from tests.helpers import data_dir

# Made-up upload files covering the awkward cases of real lists.
FILES = {
    1: [
        "company_name,company_website,employee_size,location",
        'Acme, Inc,acme.com,45,"Paris, France"',
        '"Quote ""Co""",q.com,10,USA',
        '"Multi',
        'line name",m.com,,',
        "",
        "Short,s.com",
        'Lit"eral,l.com,7,x',
        '"Tail"after,t.com,8,y',
        "",
    ],
    2: ["\ufeffcompany_website,location,extra,employee_size,company_name", "w.com,,e,501,Name", "x.com,Berlin"],
    3: ["Company_Name,company_website,employee_size,location", "a,b.com,1,c"],
    4: ["a,b.com,1,c", "d,e.com,2,f"],
    5: ["", "company_name,company_website,employee_size,location,location", "n,w.com,3,first,second"],
    6: ["company_name,company_website,employee_size,location", '"open,w.com,1,x', "still open", 'end",z.com,2,y'],
    7: ["company_name,company_website,employee_size,location", '"a', "", 'b",c.com,5,l', "x,y.com,6,"],
}


def as_rows(files):
    return [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_odd_files_match_python_csv(spark, block):
    rows = as_rows(FILES)
    got = sorted(tuple(r) for r in bound_records(frame(spark, rows), block_lines=block).select("file_id", "line_no", *REQUIRED).collect())
    assert got == read_files(rows)


def test_headers_and_status(spark):
    heads = {r["file_id"]: r for r in file_headers(records(frame(spark, as_rows(FILES)))).collect()}
    assert heads[2]["header"][0] == "company_website"
    assert heads[3]["missing"] == ["company_name"]
    assert not heads[4]["header_ok"]
    assert heads[5]["header_line"] == 2


line = st.text(alphabet=st.sampled_from(list('ab,"\n ')), max_size=12).map(lambda s: s.replace("\n", ""))


@settings(max_examples=20, deadline=None)
@given(st.lists(line, min_size=1, max_size=12))
def test_random_lines_match_python_csv(spark, body):
    rows = as_rows({9: ["company_name,company_website,employee_size,location"] + body})
    got = sorted(tuple(r) for r in bound_records(frame(spark, rows), block_lines=2).select("file_id", "line_no", *REQUIRED).collect())
    assert got == read_files(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_uploads_match_python_csv(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/csv_lines.parquet")
    rows = [tuple(r) for r in lines.select("file_id", "line_no", "line").collect()]
    got = sorted(tuple(r) for r in bound_records(lines, block_lines=97).select("file_id", "line_no", *REQUIRED).collect())
    assert got == read_files(rows)
