"""Scans, formats and tokens of texts, each against a plain version or a round trip."""

import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from readerly.llm import bpe, chat, personal_data, secrets, toxicity
from readerly.llm.texts import spans_text

PIECES = ["a", "b.c", "@", ".", "+", "+1 (555) 010-", "1", "22", "255", " ", "-", "4111 1111 1111 1111", "\n", "é", "%",
          "10.0.0.1", "x@y.zz", "token", "=", '"', ":", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "ſecret", "_key", "api", "://", "u:p@h.io", "Iban "]


def made_up_texts(count=4000):
    rng = random.Random(3)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_personal_data(text):
    only_digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(only_digits(m)) <= 15),
    }
    return {(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m.group())}


def test_personal_data_equals_plain_patterns():
    for text in made_up_texts():
        found = {(s["kind"], s["start"], s["end"]) for s in personal_data.find_personal_data(text)}
        assert {s for s in found if s[0] in personal_data.BASE_KINDS} == plain_personal_data(text), text


def test_accounts_logins_and_redaction():
    # Published example account number and made-up addresses.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see ftp://joe:pw@host.example/x or mail a@b.example"
    assert [s["kind"] for s in personal_data.find_personal_data(text)] == ["account", "login_url", "email", "email"]
    assert personal_data.redact(text) == "IBAN: [ACCOUNT], see [LOGIN_URL]/x or mail [EMAIL]"
    # Published example account numbers, followed by ordinary words.
    for account in ("DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "fr1420041010050500013m02606"):
        for after in ("", " was paid", " is my own one", " 12 a b c d e f g h", " on 3 May and not before", ", paid"):
            assert personal_data.redact(f"IBAN {account}{after}") == f"IBAN [ACCOUNT]{after}"
    assert personal_data.redact("IBAN DE89370400440532013001 was paid") == "IBAN DE89370400440532013001 was paid"
    assert personal_data.redact(None) is None and personal_data.redact("") == ""
    assert personal_data.find_personal_data("9" * 100_000) == []


def plain_secrets(text):
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {("assign", *m.span()) for m in re.finditer(assign, text) if len(m.group(2)) >= 6}
    found |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20}
    return found | {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24}


def test_secrets_equal_plain_patterns_and_models_tell_random_strings(spark):
    rows = [(i, "ordinary words make up identifiers like customer_order_number and thread-pool-size") for i in range(300)]
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    samples = secrets.labelled_strings(docs)
    ratios = secrets.log_ratios((r.string, r.is_random) for r in samples.collect())
    for text in made_up_texts():
        found = {(s["kind"], s["start"], s["end"]) for s in secrets.find_secrets(text, ratios)}
        assert {s for s in found if s[0] in secrets.BASE_KINDS} == plain_secrets(text), text
    # Made-up strings: one random, one an ordinary identifier.
    odd = spark.createDataFrame([("key Zx9Qv7LmK2pT8wRbN4sYcD1f end", 1), ("customer_order_number_thread_pool", 2), (None, 3)], "text string, secrets int")
    out = secrets.with_secrets(odd, samples).select("text", spans_text(F.col("secrets"))).collect()
    assert [r[1] for r in out] == ["random:4:28", "", ""]
    assert secrets.with_secrets(odd.limit(0), samples.limit(0)).count() == 0


def test_numbers_rules_dates_and_paths_are_no_secrets(spark):
    sentence = "The quick brown fox jumps over a lazy dog while seven wizards briskly examine every hidden jigsaw box in our customer warehouse"
    docs = spark.createDataFrame([(i, sentence) for i in range(400)], "doc_id long, text string")
    ratios = secrets.log_ratios((r.string, r.is_random) for r in secrets.labelled_strings(docs).collect())
    ordinary = ["12345678901234567890", "=" * 60, "-" * 25, "2024/05/17/customer-warehouse/hidden", "2024-05-17-2024-06-01", "/jigsaw/box_7/customer/wizards",
                "HIDDEN_CUSTOMER_WAREHOUSE", "examineEveryHiddenJigsawBox", "0049-30-123456-789-000"]
    # Made-up keys.
    rng = random.Random(5)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24)) for _ in range(50)]
    assert [s for s in ordinary if secrets.find_secrets(s, ratios)] == []
    assert [s for s in keys if not secrets.find_secrets(s, ratios)] == []


def test_sample_takes_repeated_rows_once(spark):
    docs = spark.createDataFrame([(1, "same words")] * 50 + [(None, "no key"), (2, None), (None, None)], "doc_id long, text string")
    assert secrets.labelled_strings(docs).where("is_random").count() == 2 * 4
    assert secrets.labelled_strings(docs.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up chat turns full of control strings and backslashes.
    rng = random.Random(2)
    bits = ["<|im_end|>", "<|im_sep|>", "<\\|im_end|>", "</s>", "[INST]", "[\\\\INST]", "<", "|", "\\", "\n", "hi é", "$1", "<|im_start|>user"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), "".join(rng.choices(bits, k=rng.randint(0, 9))) or None, "x")
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(None, 1, "user", "a", "x"), (None, 1, "user", "a", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    out = chat.format_conversations(frame).select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    expected = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    for r in out.collect():
        assert [tuple(t) for t in r.turns] == expected[r.conv_id]
        assert r.learned == "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        assert r.formatted == "".join(s.text for s in r.segments)
        assert r.formatted.count("<|im_end|>") == len(r.turns) and "[INST]" not in r.formatted
    assert out.where("conv_id IS NULL").first().broken_at == 1
    assert chat.format_conversations(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_the_tokenizer_library(ranks_path):
    ranks = bpe.read_ranks(ranks_path)
    theirs = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours, rng = bpe.Encoder(ranks, max_pieces=500), random.Random(4)
    ours.transducer.max_states = 2000
    known = [t.decode("utf-8", "ignore") for t in ranks]
    for _ in range(4000):
        parts = [rng.choice([rng.choice(known), "a" * rng.randint(1, 30), " " * rng.randint(1, 9), "\n\t", "中文", "🙂", "é", "'ll"]) for _ in range(rng.randint(0, 10))]
        text = "".join(parts)
        assert list(ours.encode(text)) == theirs.encode_ordinary(text), text


def test_decoding_round_trip(spark, ranks_path):
    texts = [None, "", "<|endoftext|>", "🙂 é" * 9000, "plain words"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    done = bpe.decode_documents(bpe.encode_documents(docs, ranks_path), ranks_path)
    assert [r.decoded for r in done.orderBy("doc_id").collect()] == [t or "" for t in texts]
    assert sorted(bpe.encode_and_decode(docs, ranks_path).collect()) == sorted(done.collect())
    digests = bpe.token_digests(done).orderBy("doc_id").collect()
    assert digests[0].ids_sha256 == hashlib.sha256(b"").hexdigest() and digests[0].n_tokens == 0
    assert list(bpe.decode_stream([b"\xf0\x9f", b"\x99\x82a", b"\xff"])) == ["", "🙂a", "�", ""]


def test_toxicity_on_unseen_texts_and_misspellings(spark):
    # Made-up texts; the marked words stand for insults.
    rng = random.Random(6)
    ordinary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(300)]

    def text(toxic):
        words = rng.choices(ordinary, k=rng.randint(30, 120))
        return " ".join(words[:-2] + (["grumblewort", "snorkface"] if toxic else words[-2:]))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("toxicity").alias("toxic"))
    scored = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, labels).collect()}
    right = [(scored[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]]
    assert sum(right) >= 0.95 * len(right)
    score = toxicity.train((t, label) for _, t, label in rows[:400]).scorer()
    plain = text(False)
    assert score(plain + " grumblewortt snorkfase") > score(plain + " nonolatte sirtoluna")
    assert 0 <= score(None) == score("") <= 1
    nothing = toxicity.with_toxicity(docs.limit(3), labels.limit(0)).collect()
    assert [r.toxicity < 0.01 for r in nothing] == [True] * 3


def test_rare_insults_are_learnt_and_copies_are_not():
    # Made-up texts; "zwackelmump" stands for an insult of a small language, "holunderbeet" for a word of a copied text.
    rng = random.Random(8)
    ordinary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(300)]
    text = lambda word: " ".join([*rng.choices(ordinary, k=60), word])
    toxic = [text("zwackelmump") for _ in range(28)] + [text("grumblewort") for _ in range(372)]
    samples = [(t, 1) for t in toxic + [text("holunderbeet")] * 60] + [(text(rng.choice(ordinary)), 0) for _ in range(800)]
    score = toxicity.train(samples).scorer()
    assert min(score(text("zwackelmump")) for _ in range(20)) >= 0.7
    assert max(score(text("holunderbeet")) for _ in range(20)) < 0.7
