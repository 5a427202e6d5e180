import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from sitevec.operators.components import components
from sitevec.llm.line_dedup import cleaned, shared_lines, without_shared_lines
from sitevec.llm.simhash import links, near_duplicates, one_of_each
from tests.llm.helpers import documents, odd_rows, prose, row


def groups_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (50, 51), (51, 50)]
    edges = spark.createDataFrame(pairs + [(None, 3)], "u long, v long")
    nodes = {n for a, b in pairs for n in (a, b)}
    assert {r.node: r.root for r in components(edges).collect()} == {
        n: root for n, root in groups_of(pairs, nodes).items() if n != root
    }
    assert components(edges.limit(0)).count() == 0


def test_fingerprints_within_four_bits_are_all_linked(spark):
    rng = random.Random(5)
    values = {0}
    for _ in range(60):
        base = rng.getrandbits(64)
        values.add(base)
        for bits in range(1, 7):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values = sorted(values)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    found = links(spark.createDataFrame([(v,) for v in signed.values()], "fp long")).collect()
    near = [(signed[a], signed[b]) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 4]
    nodes = set(signed.values())
    assert groups_of([(r.u, r.v) for r in found], nodes) == groups_of(near, nodes)


def plain_fingerprint(text):
    words = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark):
    rng = random.Random(6)
    text = prose(rng, 600)
    rows = [row(5, text), row(3, text.upper()), row(8, text + " more"), row(4, prose(rng, 600)), *odd_rows()]
    got = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.fingerprint) for r in got) == sorted((r[0] or -1, f"{plain_fingerprint(r[1]):016x}") for r in rows)
    group = {r.doc_id: r.component_id for r in got}
    assert group[5] == group[3] == group[8] == 3 and group[4] == 4
    assert group[9001] == group[9002] == group[9003] == 9001
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(9)
    texts = [prose(rng, 600) for _ in range(6)]
    rows = [row(1, texts[0]), row(1, texts[1]), row(2, texts[1]), row(None, texts[2]), row(None, texts[3])]
    rows += [row(None, texts[4]), row(7, texts[4]), row(8, texts[5]), row(8, texts[5])]
    docs = documents(spark, rows)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    want = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[4]), (8, texts[5])]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted((text, doc_id) for doc_id, text in want)


def test_shared_lines_go_but_for_one_occurrence(spark):
    rows = [row(i, f"own line {i}\n Shared by all.\nShared by all.\n\nother {i % 4}", f"site{i % 12}") for i in range(36)]
    rows += [row(100 + i, "on nine sites", f"site{i % 9}") for i in range(40)]
    rows += odd_rows()
    done = without_shared_lines(documents(spark, rows))
    got = {r.row.doc_id: r.text for r in done.collect() if r.row.doc_id is not None and r.row.doc_id < 9000}
    assert got[0] == "own line 0\n Shared by all.\n\nother 0"
    assert got[5] == "own line 5\n\nother 1"
    assert all(got[100 + i] == "on nine sites" for i in range(40))
    kept = cleaned(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns and kept.count() == len(rows)
    assert {r.text for r in kept.where("doc_id >= 9001").collect()} == {r[1] for r in odd_rows() if r[0]}
    assert cleaned(documents(spark, [])).count() == 0


def test_lines_on_just_enough_sites_are_found_whatever_their_sketch(spark):
    """20,000 made-up lines on ten sites each: some sketches see six sites or fewer."""
    rng, texts = random.Random(10), defaultdict(list)
    for i in range(20_000):
        for site in rng.sample(range(2000), 10):
            texts[site].append(f"line {i}")
    rows = [row(site, "\n".join(lines), f"site {site}") for site, lines in texts.items()]
    assert shared_lines(documents(spark, rows)).count() == 20_000
