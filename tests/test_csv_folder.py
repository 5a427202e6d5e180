"""Files that come to a folder step by step give the records of one batch."""

import os

from sitevec.sources.csv_files import csv_file_lines
from sitevec.sources.csv_records import REQUIRED_COLUMNS, bound_records
from sitevec.streaming.csv_folder import csv_folder_records

HEAD = "company_name,company_website,employee_size,location\n"


def test_folder_stream_equals_batch_across_restarts(spark, scratch):
    """Made-up uploads: two column orders, a line break inside quotes, and a file without the needed columns."""
    folder, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.makedirs(folder)
    drops = [
        {"1.csv": HEAD + "A,a.com,5,Oslo\n\"B\nC\",b.com,6,\n"},
        {"2.csv": "location,company_website,company_name,employee_size\nRome,d.com,D,7\n", "3.csv": "name,site\nNo,no.com\n"},
        {"4.csv": HEAD + "A,a.com,8,Bergen\n", "notes.txt": "not an upload\n"},
    ]
    counts = []
    for files in drops:
        for name, text in files.items():
            with open(f"{folder}/{name}", "w") as out:
                out.write(text)
        streamed = csv_folder_records(spark, folder, work, files_at_once=1)
        counts.append(streamed.count())
    batch = bound_records(csv_file_lines(spark, folder)).select("file_id", "line_no", *REQUIRED_COLUMNS)
    assert counts == [2, 3, 4]
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert [r.file_id for r in spark.read.parquet(f"{work}/bad_headers").collect()] == [3]
