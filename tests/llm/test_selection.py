import random
from collections import Counter

from sitevec.llm import inner_products, mixing, sharding
from tests.llm.helpers import documents, odd_rows, prose, row


def test_targets_share_by_weight_below_the_limit():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert mixing.targets([], []) == [] and mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [row(i, prose(rng, 150 + i % 100), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = documents(spark, rows + odd_rows())
    got = mixing.mix_report(docs).toPandas()
    assert len(got) == len(rows) + 9 and (got.taken <= 3 * got["size"]).all()
    by_source = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert (by_source["size"] == by_source.index).all()
    assert ((by_source.taken / by_source.target - 1).abs() < 0.05).all()
    again = mixing.mix_report(docs.repartition(5)).toPandas()
    assert sorted(got.dropna().itertuples(index=False)) == sorted(again.dropna().itertuples(index=False))
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_pieces_of_the_mix_are_parts_of_their_documents(spark):
    rng = random.Random(4)
    docs = documents(spark, [row(i, prose(rng, 300), "ab"[i % 2]) for i in range(60)])
    whole = {r.doc_id: r.text for r in docs.collect()}
    pieces = mixing.mixed_texts(docs, 64)
    assert pieces.columns == docs.columns
    taken = Counter()
    for r in pieces.collect():
        assert r.text in whole[r.doc_id] and r.n_chars == len(r.text)
        taken[r.source] += len(r.text.split())
    assert abs(taken["a"] / taken["b"] - 2.5) < 0.2


def test_hypergeometric_draws():
    rng = random.Random(1)
    draws = Counter(sharding.hypergeometric(rng, 5, 7, 4) for _ in range(40_000))
    for k, want in enumerate([35 / 495, 175 / 495, 210 / 495, 70 / 495, 5 / 495]):
        assert abs(draws[k] / 40_000 - want) < 0.01
    matrix = sharding.communication_matrix([10, 0, 33, 7], 6, 2)
    assert [sum(r) for r in matrix] == [10, 0, 33, 7]
    assert sorted(map(sum, zip(*matrix))) == [8, 8, 8, 8, 9, 9]


def test_shards_have_exact_sizes_and_every_row_once(spark):
    docs = documents(spark, [row(i, f"text {i}") for i in range(1000)] + odd_rows())
    got = sharding.sharded(docs, 7).select("row.*", "shard", "slot").toPandas()
    assert sorted(got.doc_id.fillna(-1)) == sorted(r.doc_id or (0 if r.doc_id == 0 else -1) for r in docs.collect())
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["min"] == 0).all()
    assert (sizes["nunique"] == sizes["count"]).all() and (sizes["max"] + 1 == sizes["count"]).all()
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_top_products_equal_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "CANDIDATES", 100)
    monkeypatch.setattr(inner_products, "QUERIES", 5)
    rng = random.Random(9)
    vectors = {i: [rng.gauss(0, 1) * (1 + i % 5) for _ in range(24)] for i in range(700)}
    for i in range(40):
        vectors[700 + i] = vectors[3]
    repeated = [(3, vectors[3]), (50, vectors[7]), (50, vectors[50]), (60, vectors[60])]
    odd = [(None, [1.0] * 24), (900, None), (950, [float("nan")] * 24), (1000, [None] * 24), (1050, []), (1100, [1.0, 2.0])]
    got = inner_products.top_products(spark.createDataFrame([*vectors.items(), *repeated, *odd], "vec_id long, embedding array<float>"))
    stored = spark.createDataFrame([*vectors.items(), *repeated], "vec_id long, embedding array<float>").collect()
    whole = [(r.vec_id, [int(x * 256 // 1) for x in r.embedding]) for r in stored]
    want = []
    for at, (q, asked) in enumerate(whole):
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for n, (i, v) in enumerate(whole) if n != at)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
