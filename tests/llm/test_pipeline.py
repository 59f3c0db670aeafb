"""The whole pipeline on a small made-up corpus with repeated rows, missing ids and very uneven texts."""

import hashlib
import random

import corpus_pipeline
from readerly.llm import jobs


def _text(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(words))


def _write(spark, folder, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    plain = [(i, _text(i), "en", "a" if i % 3 else "b", 0) for i in range(120)]
    toxic = [(200 + i, f"{_text(200 + i)} zzfoul zzrude zzfoul", "en", "a", 0) for i in range(60)]
    odd = [
        (3, _text(3), "en", "a", 0), (900, _text(3), "en", "b", 0),  # the row itself and a copy under another id
        (None, _text(901), None, None, None), (None, _text(901), None, None, None), (None, _text(5), "en", "a", 0),
        (7, _text(902), "en", "a", 0),  # another text under an id that is taken
        (903, None, "en", "a", 0), (904, "", "en", "a", 0), (905, "write to someone@example.org today", "en", "a", 0),
    ]
    labels = [(i, 1, 0) for i in range(120)] + [(200 + i, 0, 1) for i in range(60)]
    _write(spark, scratch_dir, plain + toxic + odd, labels)
    tokens = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {hashlib.sha256((text or "").encode()).hexdigest() for _, text, *_ in plain + odd if "@" not in (text or "")}
    found = {r.decoded_sha256 for r in tokens}
    assert texts <= found and len(found) == len(texts) + 1
    assert {r.doc_id for r in tokens} == {*range(120), None, 903, 905}
    assert sum(r.n_tokens for r in tokens) > 0


def test_near_duplicates_leave_one_row_of_each_group(spark, scratch_dir):
    rows = [(i, _text(1), "en", "a", 0) for i in (5, 4, 4, None)] + [(4, _text(2), "en", "a", 0), (None, _text(3), "en", "a", 0), (None, _text(3), "en", "a", 0)]
    _write(spark, scratch_dir, rows, [])
    docs = jobs.table(spark, scratch_dir, "documents")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: r.text) == sorted([(4, _text(1), "en", "a", 0), (4, _text(2), "en", "a", 0), (None, _text(3), "en", "a", 0)], key=lambda r: r[1])


def test_an_empty_corpus_gives_no_tokens(spark, scratch_dir):
    _write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
