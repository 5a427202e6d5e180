"""Streams equal their batch jobs, survive restarts and never double-count a file or message."""

import os

import pyarrow.parquet as pq

from sitevec.plans import messages, uploads
from sitevec.streaming import queues, uploads as stream_uploads
from tests.helpers import data_dir


def split_table(src_dir, dst_dir, name, parts):
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    cuts = [round(n * i / parts) for i in range(parts + 1)]
    pieces = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    return pieces


def copy_table(src_dir, dst_dir, name):
    pq.write_table(pq.read_table(f"{src_dir}/{name}.parquet"), f"{dst_dir}/{name}.parquet")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def announced(spark, table):
    from sitevec.sources.events import file_arrivals

    return sorted(r.file_id for r in file_arrivals(spark.createDataFrame(table.to_pandas())).collect())


def scan_of(spark, base, file_ids):
    return rows(uploads.csv_scan(spark, base).where(uploads.F.col("file_id").isin(file_ids)))


def test_csv_arrivals_restart_reads_only_new_files(spark, scratch):
    src = data_dir("sf0.01")
    base = os.path.join(scratch, "data")
    os.makedirs(base)
    copy_table(src, base, "csv_lines")
    first, second = split_table(src, base, "upload_events", 2)
    pq.write_table(first, f"{base}/upload_events.parquet")
    work = os.path.join(scratch, "work")
    early = rows(stream_uploads.csv_arrival_stream(spark, base, work))
    assert early == scan_of(spark, src, announced(spark, first))
    pq.write_table(second, f"{base}/upload_events-2.parquet")
    late = rows(stream_uploads.csv_arrival_stream(spark, base, work))
    import pyarrow as pa

    both = announced(spark, pa.concat_tables([first, second]))
    assert late == scan_of(spark, src, both)
    assert {r.file_id for r in spark.read.parquet(f"{work}/manifest").collect()} == set(both)


def test_csv_arrival_stream_equals_batch(spark):
    base = data_dir("sf0.01")
    streamed = rows(stream_uploads.csv_arrival_stream(spark, base))
    assert streamed == scan_of(spark, base, announced(spark, pq.read_table(f"{base}/upload_events.parquet")))


def test_catalog_stream_equals_batch_across_restarts(spark, scratch):
    src = data_dir("sf0.01")
    base = os.path.join(scratch, "data")
    os.makedirs(base)
    copy_table(src, base, "catalog_rows")
    pieces = split_table(src, base, "queue_messages", 3)
    work = os.path.join(scratch, "work")
    pq.write_table(pieces[0], f"{base}/queue_messages.parquet")
    queues.stream_catalog_upsert(spark, base, work).collect()
    for i, piece in enumerate(pieces[1:], start=2):
        pq.write_table(piece, f"{base}/queue_messages-{i}.parquet")
        final = rows(queues.stream_catalog_upsert(spark, base, work))
    batch = rows(messages.catalog_company_metadata(spark, src))
    assert final == batch


def test_hourly_volume_matches_batch_counts(spark, scratch):
    src = data_dir("sf0.01")
    base = os.path.join(scratch, "data")
    os.makedirs(base)
    pieces = split_table(src, base, "queue_messages", 2)
    pq.write_table(pieces[1], f"{base}/queue_messages.parquet")
    work = os.path.join(scratch, "work")
    queues.queue_volume_by_hour_stream(spark, base, work).collect()
    pq.write_table(pieces[0], f"{base}/queue_messages-late.parquet")
    final = rows(queues.queue_volume_by_hour_stream(spark, base, work))
    F = uploads.F
    msgs = spark.read.parquet(f"{src}/queue_messages.parquet")
    expect = rows(
        msgs.groupBy("queue", F.date_trunc("hour", "sent_at").alias("window_start")).agg(
            F.countDistinct("message_id").alias("n_messages"),
            F.countDistinct("message_id", "receive_count").alias("n_deliveries"),
        )
    )
    assert final == expect
