"""Vector search, near-duplicate vectors, shards and mixing against brute force and exact counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from readerly.llm import cover_tree, lattice, mixture, shards


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(900, 6)).round(1)
    vectors = np.vstack([base, base[:80], np.zeros((5, 6)), base[:3] * 1e12])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1.0, None] * 3), (5002, [math.nan] * 6), (5003, [math.inf] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scaled = cover_tree.scaled_vectors(frame, "vec_id", "embedding", 256)
    found = defaultdict(list)
    for r in cover_tree.top_inner_products(scaled.where("id % 50 = 0"), scaled, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    whole = [[math.floor(256 * x) for x in v] for _, v in rows]
    for q in range(0, len(rows), 50):
        clipped = lambda x: max(-(2**63), min(2**63 - 1, x))
        every = sorted((-clipped(sum(a * b for a, b in zip(whole[q], w))), i) for i, w in enumerate(whole) if i != q)
        assert found[q] == [(i, -s) for s, i in every[:5]]
    assert len(found) == len(range(0, len(rows), 50))
    assert cover_tree.top_inner_products(scaled.limit(0), scaled, 5).count() == 0
    assert cover_tree.top_inner_products(scaled.where("id = 0"), scaled.where("id < 3"), 5).count() == 2


def test_search_passes_over_most_pairs_of_clustered_vectors(monkeypatch):
    compared = []
    compare = cover_tree.Search._compare
    monkeypatch.setattr(cover_tree.Search, "_compare", lambda self, rows, ids, data: (compared.append(len(rows) * len(ids)), compare(self, rows, ids, data)))
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * (rng.normal(size=(80, 8))[rng.integers(0, 80, 8000)] + 0.02 * rng.normal(size=(8000, 8)))).astype(np.int64)
    ids, queries = np.arange(8000), np.arange(0, 8000, 20)
    search = cover_tree.Search(queries, vectors[queries], 5)
    search.visit(ids, vectors)
    assert sum(compared) < len(queries) * len(ids) / 3
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -(2**62)
    assert (search.best == -np.sort(-scores, axis=1)[:, :5]).all()


def test_search_compares_vectors_of_equal_length_only(spark):
    frame = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [1, 1, 1]), (4, [2, 2, 2]), (5, [9]), (6, [])], "id long, v array<long>")
    found = {(r.query_id, r.id, r.score) for r in cover_tree.top_inner_products(frame, frame, 5).collect()}
    assert found == {(1, 2, 11), (2, 1, 11), (3, 4, 6), (4, 3, 6)}


def test_lattice_points_are_nearest():
    x = np.random.default_rng(0).normal(size=(300, 8)) * 2
    points = lattice.nearest_lattice_point(x)
    around = lattice.shortest_vectors()
    assert around.shape == (240, 8) and np.allclose((around**2).sum(1), 2)
    others = ((x[:, None] - points[:, None] - around[None]) ** 2).sum(-1).min(1)
    assert (((x - points) ** 2).sum(1) <= others + 1e-9).all()


@pytest.mark.parametrize("size", [16, 64, 768])
def test_close_vectors_share_cells_whatever_their_length(size):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(rng.normal(size=(3000, size)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    found, near = lattice.cells(one), lattice.cells(0.981 * one + (1 - 0.981**2) ** 0.5 * aside)
    meets = lambda a, b: (a[:, :, None] == b[:, None, :]).any((1, 2)).mean()
    assert meets(found, near) >= 0.99 and meets(found, np.roll(near, 1, axis=0)) <= 0.01


def test_near_duplicate_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    vectors = np.vstack([centres, centres[:40] + 0.1 * rng.normal(size=(40, 32)), centres[:1] + 0.05 * rng.normal(size=(90, 32)), centres[:9]])
    labels = [int(x) if x else None for x in rng.integers(0, 4, 100)] + [1] * (len(vectors) - 100)
    rows = [(i, [float(x) for x in v], label, 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, 0), (901, [0.0] * 32, 1, 0), (902, [0.0] * 32, 1, 0), (903, [math.nan] * 32, 1, 0), (904, [1.0, 2.0], 1, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id int")
    out = {r.vec_id: r for r in lattice.near_duplicate_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(vectors), dtype=bool)
    assert len(out) == len(rows) + len(odd)
    found = sum(out[i].n_links for i in range(len(rows)))
    assert all(out[i].n_links <= linked[i].sum() for i in range(len(rows))) and found >= 0.98 * linked.sum()
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        root = np.minimum(root, np.where(linked, root[None, :], len(vectors)).min(1))
    assert sum(out[i].component_id == root[i] for i in range(len(rows))) >= 0.98 * len(rows)
    assert all(out[i].n_links == 0 and out[i].component_id == i for i in range(900, 905))
    assert lattice.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = [(i, f"t{i % 7}" if i % 5 else None, "x") for i in range(1003)] + [(1, "t1", "x")] * 4
    frame = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    out = shards.shuffle_into_shards(frame, 7, rows_per_task=40).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((r[0], r[1]) for r in rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [143] * 1 + [144] * 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shuffle_into_shards(frame.limit(0), 7).count() == 0


def test_matrix_keeps_its_sums_and_expectation():
    rng = np.random.default_rng(0)
    drawn = np.array([shards.communication_matrix([30, 50, 20], [40, 60], rng) for _ in range(4000)])
    assert (drawn.sum(2) == [30, 50, 20]).all() and (drawn.sum(1) == [40, 60]).all()
    assert np.allclose(drawn.mean(0), np.outer([30, 50, 20], [0.4, 0.6]), atol=0.2)
    assert np.isclose(drawn[:, 0, 0].var(), 30 * 0.4 * 0.6 * 70 / 99, rtol=0.1)
    large = shards.communication_matrix([3 * 10**9, 10**9], [2 * 10**9] * 2, rng)
    assert large.sum(0).tolist() == [2 * 10**9] * 2 and large.sum(1).tolist() == [3 * 10**9, 10**9]


def test_draws_of_any_size_follow_the_exact_law(monkeypatch):
    rng = np.random.default_rng(6)
    many = np.array([shards._hypergeometric(10**10, 3 * 10**10, 10**9, rng) for _ in range(8000)])
    deviation = (10**9 * 0.25 * 0.75 * 39 / 40) ** 0.5
    assert abs(many.mean() - 2.5e8) < 4 * deviation / 8000**0.5 and abs(many.std() / deviation - 1) < 0.04
    assert shards._hypergeometric(4 * 10**9, 0, 7, rng) == 7 and shards._hypergeometric(0, 4 * 10**9, 7, rng) == 0
    monkeypatch.setattr(shards, "NUMPY_DRAWS_BELOW", 0)
    few = Counter(shards._hypergeometric(5, 900, 400, rng) for _ in range(20000))
    assert all(abs(few[k] / 20000 - math.comb(5, k) * math.comb(900, 400 - k) / math.comb(905, 400)) < 0.015 for k in range(6))


def test_mixing_keeps_every_document_and_the_weights(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 10 < 7 else "mid" if i % 10 < 9 else None, 1) for i in range(4000)]
    rows += [(5000, None, "mid", 1), (5001, "", "lonely", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    out = mixture.mix_sources(frame, most_repeats=2.0).collect()
    words, given = Counter(), Counter()
    for _, text, source, _ in rows:
        words[source] += len((text or "").split())
    by_block = defaultdict(Counter)
    for r in out:
        given[r.source] += len((r.text or "").split())
        by_block[r.block][r.source] += len((r.text or "").split())
    assert {r.doc_id for r in out} == {r[0] for r in rows}
    repeats = {s: given[s] / words[s] for s in ("big", "mid", None)}
    assert repeats["big"] == 1 and 1 < repeats["mid"] < repeats[None] and abs(repeats[None] - 2) < 0.02
    for block in by_block.values():
        assert all(abs(block[s] / block.total() - given[s] / given.total()) < 0.02 for s in repeats)
    assert mixture.mix_sources(frame.limit(0)).count() == 0
    half = mixture.mix_sources(frame, budget=words.total() / 2, most_repeats=1.0).collect()
    assert abs(sum(len((r.text or "").split()) for r in half) / (words.total() / 2) - 1) < 0.02


def test_exponent_meets_its_target(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    exponent = mixture.find_exponent(shares, most_repeats=3.0)
    assert abs((0.7 / 0.1) ** (1 - exponent) - 3) < 1e-3
    exponent = mixture.find_exponent(shares, entropy=1.0)
    weights = np.array([0.7, 0.2, 0.1]) ** exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.0) < 1e-4
    assert mixture.find_exponent(shares, most_repeats=100.0) == 0.0
