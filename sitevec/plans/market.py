"""What the stored vectors say about companies: the same company twice, lookalikes of a list, market segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.company import website_id
from sitevec.functions.vectors import STORED_DIMS, as_doubles, divide_by, dot, is_all_zero, l2_norm
from sitevec.operators.components import components
from sitevec.operators.similarity import pairs_above, topk
from sitevec.operators.stage_tables import saved
from sitevec.plans.search import NEAR_COPY_COSINE
from sitevec.plans.uploads import clean, raw_records
from sitevec.sources.tables import read_table

#: Companies proposed for each list, and segments of the market.
LOOKALIKES, SEGMENTS = 50, 20


def _unit_vectors(spark: SparkSession, base_dir: str, dims: int) -> DataFrame:
    """Searchable stored vectors at unit length: id, vector, company_website."""
    stored = read_table(spark, base_dir, "index_vectors").where((F.size("vector") == dims) & ~is_all_zero(F.col("vector")))
    vector = as_doubles(F.col("vector"))
    rows = stored.select("id", vector.alias("vector"), l2_norm(vector).alias("norm"), F.col("metadata.company_website").alias("company_website"))
    return rows.select("id", divide_by(F.col("vector"), F.col("norm")).alias("vector"), "company_website")


def company_groups(
    spark: SparkSession, base_dir: str, threshold: float = NEAR_COPY_COSINE, dims: int = STORED_DIMS
) -> DataFrame:
    """Stored companies grouped by near-equal vectors, with one record kept for each group.

    Links join companies whose cosine is ``threshold`` or more, and a group holds all that links connect; a vector of
    another length or all zero is a group of its own.  ``group_id`` is the smallest id of the group, and ``kept`` marks the
    member written last, of equal ones that with the smallest id.
    """
    stored = read_table(spark, base_dir, "index_vectors")
    items = stored.where((F.size("vector") == dims) & ~is_all_zero(F.col("vector")))
    # copies of a vector hang on the first of them, which alone is compared with others
    first = saved(items.groupBy("vector").agg(F.min("id").alias("first")))
    copies = items.join(first, "vector").select(F.col("id").alias("u"), F.col("first").alias("v")).where("u <> v")
    links = pairs_above(first.select(F.col("first").alias("iid"), F.col("vector").alias("ivec")), dims, threshold)
    roots = components(links.select(F.col("id_a").alias("u"), F.col("id_b").alias("v")).unionByName(copies))
    grouped = stored.select("id", "written_at").join(roots.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.select("id", "written_at", F.coalesce("root", "id").alias("group_id"))
    latest = grouped.groupBy("group_id").agg(F.count("*").alias("n_members"), F.max("written_at").alias("written_at"))
    first = grouped.join(latest, ["group_id", "written_at"]).groupBy("group_id", "n_members").agg(F.min("id").alias("first"))
    return grouped.join(first, "group_id").select("id", "group_id", "n_members", (F.col("id") == F.col("first")).alias("kept"))


def lookalike_companies(spark: SparkSession, base_dir: str, k: int = LOOKALIKES, dims: int = STORED_DIMS) -> DataFrame:
    """For each uploaded list the ``k`` stored companies most like it that are not on it.

    A list is compared by its profile, the mean of the unit vectors of its stored companies.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    companies = saved(_unit_vectors(spark, base_dir, dims))
    listed = clean(raw_records(spark, base_dir)).select(F.col("file_id").cast("string").alias("qid"), website_id(F.col("company_website")).alias("cid"))
    listed = saved(listed.distinct().join(companies.select(F.col("id").alias("cid")), "cid", "left_semi"))
    members = listed.join(companies.select(F.col("id").alias("cid"), array_to_vector("vector").alias("v")), "cid")
    profiles = members.groupBy("qid").agg(vector_to_array(Summarizer.mean(F.col("v"))).alias("qvec")).where(~is_all_zero(F.col("qvec")))
    none = F.lit(None).cast("string")
    queries = profiles.select("qid", "qvec", F.lit(k).alias("k"), none.alias("size_filter"), none.alias("location_filter"))
    candidates = companies.select(F.col("id").alias("cid"), F.col("vector").alias("cvec"), none.alias("size"), none.alias("location"))
    hits = topk(saved(queries), candidates, dims, cosine=True, excluded=listed)
    return hits.join(companies.select(F.col("id").alias("cid"), "company_website"), "cid").select(
        F.col("qid").cast("bigint").alias("file_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("cid").alias("id"),
        "company_website",
        F.col("score").alias("cosine"),
    )


def company_segments(spark: SparkSession, base_dir: str, segments: int = SEGMENTS, dims: int = STORED_DIMS) -> DataFrame:
    """Every searchable company with its market segment and its cosine to the segment's centre.

    Segments come from k-means on unit vectors.  Then each company moves to the centre most similar to it, and the
    centres to the mean of their companies, until hardly any company moves.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    # sorted into the same partitions each time, so that a rerun starts from the same centres
    rows = saved(_unit_vectors(spark, base_dir, dims).repartition(spark.sparkContext.defaultParallelism, "id").sortWithinPartitions("id"))
    data = rows.select("id", "vector", array_to_vector("vector").alias("features"))
    if rows.isEmpty():
        return rows.select("id", F.lit(0).alias("segment"), F.lit(0.0).alias("similarity"))
    fits = [KMeans(k=segments, seed=seed, maxIter=30, initSteps=5, predictionCol="segment").fit(data) for seed in range(3)]
    model = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = model.transform(data).select("id", "vector", "features", "segment")
    for _ in range(10):
        placed = saved(placed)
        centres = placed.groupBy("segment").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"))
        centres = centres.select("segment", "centre", l2_norm(F.col("centre")).alias("size")).where("size > 0")
        all_centres = F.broadcast(centres.agg(F.collect_list(F.struct("segment", "centre", "size")).alias("centres")))
        near = F.transform("centres", lambda c: F.struct((dot(F.col("vector"), c["centre"]) / c["size"]).alias("similarity"), (-c["segment"]).alias("order")))
        own = F.filter(near, lambda c: c["order"] == -F.col("segment"))[0]["similarity"]
        compared = placed.join(all_centres).select("id", "vector", "features", "segment", own.alias("similarity"), (-F.array_max(near)["order"]).alias("nearest"))
        compared = saved(compared)
        counts = compared.agg(F.sum((F.col("nearest") != F.col("segment")).cast("int")), F.count("*")).first()
        if counts[0] <= 0.005 * counts[1]:
            break
        placed = compared.select("id", "vector", "features", F.col("nearest").alias("segment"))
    return compared.select("id", F.col("segment").cast("int").alias("segment"), "similarity")
