"""Company groups, lookalikes and segments against brute force on stored and on made-up vectors."""

import numpy as np
import pytest

from sitevec.functions.company import website_id
from sitevec.plans import market, uploads
from tests.helpers import data_dir


def stored_vectors(spark, base):
    """Ids and unit vectors of the searchable companies, in the order of their ids."""
    rows = spark.read.parquet(f"{base}/index_vectors.parquet").collect()
    rows = sorted((r for r in rows if len(r.vector) == 256 and any(r.vector)), key=lambda r: r.id)
    m = np.array([r.vector for r in rows], float)
    return [r.id for r in rows], m / np.linalg.norm(m, axis=1, keepdims=True)


def clustered(rng, n, dims=24):
    """Made-up vectors around one centre for every 50 of them, a tenth of them near copies."""
    centres = rng.standard_normal((max(2, n // 50), dims))
    m = centres[rng.integers(0, len(centres), n)] + 0.4 * rng.standard_normal((n, dims))
    m[: n // 10] = m[n // 10 : 2 * (n // 10)] + 0.05 * rng.standard_normal((n // 10, dims))
    return m


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_company_groups_equal_union_find(spark, folder):
    base = data_dir(folder)
    ids, unit = stored_vectors(spark, base)
    stored = {r.id: r.written_at for r in spark.read.parquet(f"{base}/index_vectors.parquet").select("id", "written_at").collect()}
    root = {i: i for i in stored}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))):
        low, high = sorted((find(ids[a]), find(ids[b])))
        root[high] = low
    groups = {}
    for i in stored:
        groups.setdefault(find(i), []).append(i)
    want = set()
    for members in groups.values():
        latest = max(stored[i] for i in members)
        kept = min(i for i in members if stored[i] == latest)
        want |= {(i, min(members), len(members), i == kept) for i in members}
    assert {tuple(r) for r in market.company_groups(spark, base).collect()} == want


def test_lookalikes_equal_brute_force_and_are_not_on_the_list(spark):
    base, k = data_dir("sf0.01"), 7
    ids, unit = stored_vectors(spark, base)
    at = {i: n for n, i in enumerate(ids)}
    lists = {}
    for r in uploads.clean_companies(spark, base).select("file_id", website_id("company_website").alias("id")).distinct().collect():
        if r.id in at:
            lists.setdefault(r.file_id, set()).add(r.id)
    got = {}
    for r in market.lookalike_companies(spark, base, k=k).collect():
        got.setdefault(r.file_id, {})[r.rank] = (r.id, r.cosine)
    assert got.keys() == lists.keys() and len(lists) > 1
    for file_id, listed in lists.items():
        profile = unit[[at[i] for i in listed]].mean(axis=0)
        cosine = unit @ profile / np.linalg.norm(profile)
        best = sorted((-c, i) for c, i in zip(cosine, ids) if i not in listed)[:k]
        assert [got[file_id][rank][0] for rank in range(1, len(best) + 1)] == [i for _, i in best]
        assert np.allclose([got[file_id][rank][1] for rank in range(1, len(best) + 1)], [-c for c, _ in best])


def test_segments_are_nearly_as_good_as_the_best_of_ten_runs(spark):
    base = data_dir("sf0.1")
    ids, unit = stored_vectors(spark, base)
    rows = {r.id: r for r in market.company_segments(spark, base).collect()}
    assert rows.keys() == set(ids)
    label = np.array([rows[i].segment for i in ids])

    def centres(label):
        means = np.array([unit[label == s].mean(axis=0) if (label == s).any() else np.zeros(256) for s in range(20)])
        return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)

    near = unit @ centres(label).T
    own = near[np.arange(len(ids)), label]
    assert np.allclose(own, [rows[i].similarity for i in ids]) and np.mean(own >= near.max(axis=1) - 1e-9) >= 0.98
    best = 0.0
    for seed in range(10):
        c = unit[np.random.default_rng(seed).choice(len(ids), 20, replace=False)]
        for _ in range(30):
            c = centres((unit @ c.T).argmax(axis=1))
        best = max(best, (unit @ c.T).max(axis=1).mean())
    assert own.mean() >= 0.9 * best
    again = {r.id: r.segment for r in market.company_segments(spark, base).collect()}
    assert again == {i: r.segment for i, r in rows.items()}
