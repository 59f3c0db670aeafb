"""Source and filter audits against plain versions of the same rules, on small made-up documents."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from readerly.llm import filter_audit, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, part string"


def _documents():
    draw = random.Random(3)
    words = ["Alpha", "beta", "ΓΑΜΜΑ", "naïve", "x", "don't", "7up", "日本", "rare", "Zulu"]
    rows = []
    for i in range(300):
        text = " ".join(draw.choices(words, range(10, 0, -1), k=draw.choice([0, 3, 20, 60, 200])))
        rows.append((i, text, draw.choice(["en", "en", "de", None]), draw.choice(["a", "a", "b", "c", None]), "clash"))
    same = "one text that very many rows share " * 10
    rows += [(1000 + i, same, "en", "a", None) for i in range(150)] + [(7, same, "en", "b", None), (7, same, "en", "b", None)]
    rows += [(2000, None, "fr", "a", None), (2001, "", "fr", "b", None), (None, same, "en", "c", None), (None, "SHOUT $", "en", None, None)]
    rows += [(3000, "word " * 200_000, "en", "a", None), (3001, "alpha\x0b\x1cbeta\x00", "de", "b", None)]
    return rows


def _plain_divergence(rows):
    pattern = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, documents, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = pattern.findall((text or "").translate(small))
        documents[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        share = {}
        for source in sources | {...}:
            own = counts[lang, source] if source is not ... else sum((counts[lang, s] for s in sources), Counter())
            total = sum(own[t] for t in kept) + len(kept)
            share[source] = {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}
        far = lambda p, q: (p - q) ** 2 // q
        for source in sources:
            p = share[source]
            pairs = [(-sum(far(p[t], share[o][t]) for t in kept), o.encode()) for o in sources - {source}]
            telling = [(-far(p[t], share[...][t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > share[...][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(telling)[:4])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_source_divergence_equals_the_plain_rule(spark, monkeypatch):
    rows = _documents()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = _plain_divergence(rows)
    assert {tuple(r) for r in source_audit.source_divergence(frame, most_terms=4).collect()} == want
    assert source_audit.source_divergence(frame.limit(0)).count() == 0


def test_stripes_that_outgrow_a_task_are_merged(spark):
    """More different terms than a task holds, each in three documents far apart."""
    texts = [" ".join(f"w{chr(97 + i // 676 % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}q{chr(97 + i // 17576)}" for i in range(60_000))] * 3
    frame = spark.createDataFrame([(t + " same", "en", f"s{i}") for i, t in enumerate(texts)], "text string, lang string, source string")
    named = frame.selectExpr("lang", "source", "cast(text AS binary) AS text")
    limit, source_audit.MOST_STRIPES = source_audit.MOST_STRIPES, 1000
    try:
        stripes = source_audit.term_stripes(named.repartition(1)).collect()
    finally:
        source_audit.MOST_STRIPES = limit
    assert len(stripes) == 60_001
    assert all(s.documents == 3 and sorted(s.counts) == [("s0", 1), ("s1", 1), ("s2", 1)] for s in stripes)


def test_shares_stay_exact_for_very_large_counts():
    import numpy as np

    counts, total = [0, 3, 10**15 + 7, 8 * 10**15], 9 * 10**15 - 1
    assert source_audit.shares(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def _plain_audit(rows, labels):
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    facts = []
    for doc, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc is not None and doc > first[text],
        )) if failed}
        facts.append((source or "", doc, fails))
    out = set()
    for part in {p for p, *_ in facts}:
        own = [(d, f) for p, d, f in facts if p == part]
        by_filter, steps = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d, fails in left if f in fails]
                left = [(d, fails) for d, fails in left if f not in fails]
                by_filter[f] += len(gone)
                steps.append((order, step, f, len(left), len(gone), sum(d in good for d in gone), sum(d in toxic for d in gone)))
        for order, step, f, kept, gone, lost, bad in steps:
            failed = sum(f in fails for _, fails in own)
            out.add((part, order, step, kept, gone, failed - gone, sum(fails == {f} for _, fails in own), lost, bad, by_filter[f]))
    return out


def test_filter_audit_equals_the_plain_rule(spark, monkeypatch):
    rows = _documents()
    labels = [(i, i % 3 == 0 and 1 or 0, i % 5 == 0 and 1 or 0) for i in range(0, 1100, 2)] + [(4, None, 1), (4, 1, None), (99_999, 1, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    out = filter_audit.audit_documents(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = [tuple(r) for r in out.collect()]
    assert len(found) == len(set(found)) == 600 * len({r[3] or "" for r in rows})
    assert set(found) == _plain_audit(rows, labels)
    assert filter_audit.audit_documents(frame.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_fields_of_packed_integers_never_overflow():
    everything = (1 << 7) - 1
    total = 10**15 * filter_audit.packed(everything) + 3 * filter_audit.packed(0)
    fields = filter_audit.unpack(total)
    assert fields[-1] == 10**15 + 3 and set(fields[:-1]) == {0, 10**15} and (fields[:-1] > 0).sum() == 3 * 120
