"""SimHash fingerprints against a bit-by-bit version, and groups against all pairs."""

import random

import xxhash

from readerly.llm.components import connected_components
from readerly.llm.simhash import fingerprint, fingerprint_links, simhash_groups


def slow_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(n)]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)
    return value - (1 << 64) if value >> 63 else value


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_equals_the_bitwise_definition():
    for text in (None, "", " \t\n", "one", "One TWO three", "É é x É y z", "a b c d e f " * 40, "w " * 70_000):
        assert fingerprint(None if text is None else text.encode(), 4) == slow_fingerprint(text, 4)


def test_links_join_exactly_the_close_fingerprints(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(60):
        base = rng.choice(values)
        values.append(base ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 4, 5, 6]))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values} | {0, -1})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(fingerprint_links(frame, 4)).collect()}
    expected = smallest_reachable(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {v: found.get(v, v) for v in values} == expected


def test_groups_of_odd_rows(spark):
    # Made-up rows: blank, missing and repeated texts, a missing key and a clashing column name.
    rows = [(5, "", 1), (3, None, 1), (9, "a b c d e", 2), (7, "A  b\tc d e", 2), (7, "A  b\tc d e", 2),
            (None, "a b c d e", 3), (1, "quite another text with other words", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    out = sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str)
    assert out == sorted([(5, 3), (3, 3), (9, 7), (7, 7), (7, 7), (None, 7), (1, 1)], key=str)
    assert simhash_groups(docs.limit(0)).count() == 0
    assert simhash_groups(docs).columns == ["doc_id", "fingerprint", "component_id"]


def test_components_of_chain_star_and_noise(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(500, 500), (None, 7)]
    frame = spark.createDataFrame(links, "left long, right long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(frame.limit(0)).count() == 0
