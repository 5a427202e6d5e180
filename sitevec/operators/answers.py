"""Answers of paid services, kept for good, so that no question is paid for twice.

A task writes the answers of a call to the store before it makes the next one, outside Spark's own commit: whatever
stops a task or the whole run, only calls under way are repeated.  The store is a folder of Parquet files that Spark
reads like any other table.  It must be storage that every executor can write, given as a path or a URI that pyarrow knows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.operators.partitioned_store import exists
from sitevec.operators.stage_tables import write
from sitevec.session import ship_package

#: Kinds of answers, by their SQL type.
ARROW_TYPES = {"string": pa.string(), "array<double>": pa.list_(pa.float64())}

#: Questions of a task, about: tasks grow in number with the questions, not in length.
QUESTIONS = 256

#: What a service says to each question of a call: the answer or None, the attempts made, and why there is none.
Answers = list[tuple[object, int, str | None]]


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else path
    return fs.FileSystem.from_uri(path)


def _keep(folder: str, table: pa.Table) -> None:
    """Write one file that appears in ``folder`` whole or not at all."""
    files, at = storage(folder)
    files.create_dir(at, recursive=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table, f"{at}/_{name}", filesystem=files)  # readers skip names with an underscore
    files.move(f"{at}/_{name}", f"{at}/{name}")


def _kept_keys(folder: str) -> set[str]:
    """What earlier attempts of a task have answered in its own folder."""
    files, at = storage(folder)
    found = files.get_file_info(fs.FileSelector(at, allow_not_found=True))
    names = [f.path for f in found if not f.base_name.startswith("_")]
    return {key for name in names for key in pq.read_table(name, columns=["key"], filesystem=files)["key"].to_pylist()}


def kept_answers(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One row for each answered question: ``key, answer, attempts``."""
    schema = f"key string, answer {kind}, attempts int"
    if not exists(spark, f"{path}/answers"):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{path}/answers")
    return stored.dropDuplicates(["key"])


def ask_once(
    questions: DataFrame,
    path: str,
    ask: Callable[[list[str]], Answers],
    kind: str,
    per_call: int,
    tasks: int | None = None,
) -> DataFrame:
    """The answer to each question, asking only what the store at ``path`` doesn't hold yet.

    ``questions``: ``key, question``, neither null.  Equal keys are one question.  ``ask`` gets up to ``per_call`` questions
    at a time, from ``tasks`` tasks (by default one for every QUESTIONS, but no core idle).  Returns ``key, answer, attempts, error``; a question without an
    answer has a null one and is asked again by the next run.
    """
    spark = questions.sparkSession
    ship_package(spark)
    run, arrow_type = uuid.uuid4().hex, ARROW_TYPES[kind]
    tasks = tasks or max(spark.sparkContext.defaultParallelism, math.ceil(questions.count() / QUESTIONS))
    new = questions.select("key", "question").join(kept_answers(spark, path, kind).select("key"), "key", "left_anti")

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task that runs again gets the same keys, since these decide the partition.
        folder = f"{path}/answers/{run}/{TaskContext.get().partitionId()}"
        done = _kept_keys(folder)
        for batch in batches:
            batch = batch[~batch["key"].isin(done)]
            for start in range(0, len(batch), per_call):
                part = batch.iloc[start : start + per_call]
                replies = list(zip(part["key"], ask(part["question"].tolist())))
                good = [(key, answer, attempts) for key, (answer, attempts, _) in replies if answer is not None]
                if good:
                    keys, answers, attempts = zip(*good)
                    columns = [pa.array(keys, pa.string()), pa.array(answers, arrow_type), pa.array(attempts, pa.int32())]
                    _keep(folder, pa.table(columns, ["key", "answer", "attempts"]))
                bad = [(key, attempts, error) for key, (answer, attempts, error) in replies if answer is None]
                if bad:
                    yield pd.DataFrame(bad, columns=["key", "attempts", "error"])

    # By a hash: Spark would leave out a shuffle by the key itself here, and merge its partitions.
    placed = new.dropDuplicates(["key"]).repartition(tasks, F.xxhash64("key"))
    failed = write(placed.mapInPandas(work, "key string, attempts int, error string"), f"{path}/failed/{run}")
    good = kept_answers(spark, path, kind).withColumn("error", F.lit(None).cast("string"))
    failed = failed.join(good.select("key"), "key", "left_anti")  # another attempt of the task may have had more luck
    both = good.unionByName(failed.withColumn("answer", F.lit(None).cast(kind)))
    return questions.select("key").distinct().join(both, "key")
