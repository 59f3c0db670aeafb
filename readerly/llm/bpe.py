"""Byte-level BPE encoding and decoding with a lazily built transducer.

Merging by rank has one outcome per piece, and a token sequence is that outcome
exactly when every two neighbours are the outcome for their own joined bytes. So
a nondeterministic automaton can read a piece byte by byte: its states are the
last finished token and the bytes of the next one so far. The transducer here is
its determinised form, built only for the states that texts reach. A state keeps
the tokens on which its open readings still differ; what they agree on is
emitted at once, after a lookahead bounded by the longest token.

Decoding joins the tokens' bytes and reads them with an incremental UTF-8
decoder, which keeps a character split over two tokens until it is whole.
"""

from __future__ import annotations

import base64
import codecs
import marshal
import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.llm.texts import with_text_column

# The split pattern that belongs to the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_STATES = 250_000
STATE_BITS = 32
LAST_STATE = (1 << STATE_BITS) - 1
MAX_PIECES = 150_000
LONGEST_KEPT_PIECE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def _packed(readings: tuple[tuple[int | None, int, tuple[int, ...]], ...]) -> bytes:
    """The readings of a state in a fifth of their memory. Version 2 gives equal readings equal bytes."""
    return marshal.dumps(readings, 2)


class _Steps(dict):
    """Transitions by state and byte, each built when it is first taken.

    A transition is one number: the next state, and above its ``STATE_BITS`` the place
    of the emitted tokens in a list. A worker holds hundreds of thousands of them.
    """

    def __init__(self, build: Callable[[int, int], int]):
        super().__init__()
        self.build = build

    def __missing__(self, at: int) -> int:
        self[at] = found = self.build(at >> 8, at & 255)
        return found


class Transducer:
    """Encodes pieces of bytes by merge ranks.

    The transition table is dropped and begun anew when it holds ``max_states``
    states, so memory stays bounded on any text.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._child: dict[int, int] = {}
        self._token_at: list[int | None] = [None]
        self._inner = {0}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self._inner.add(node)
                at = node << 8 | byte
                if at not in self._child:
                    self._child[at] = len(self._token_at)
                    self._token_at.append(None)
                node = self._child[at]
            self._token_at[node] = rank
        self._grown = lru_cache(None)(self._growth)
        self._neighbours = lru_cache(1 << 15)(self._are_neighbours)
        self._reset()

    def _reset(self) -> None:
        """Forget all states but the start: nothing finished, nothing begun."""
        start = _packed(((None, 0, ()),))
        self._ids = {start: 0}
        self._readings = [start]
        self._emitted = {(): 0}
        self._outputs = [()]
        self._steps = _Steps(self._step)

    def _growth(self, token: int) -> tuple[list[bytes], list[bytes]] | None:
        """How the token's first and last part grow, from one byte to the whole token.

        None for a token that merging its own bytes does not give.
        """
        whole = self.bytes_of[token]
        parts = [whole[i : i + 1] for i in range(len(whole))]
        first, last = parts[:1], parts[-1:]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            least = min(found)
            if least == math.inf:
                return None
            at = found.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                first.append(parts[0])
            if at == len(parts) - 1:
                last.append(parts[-1])
        return first, last

    def _are_neighbours(self, left: int | None, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives just these tokens.

        It does unless, at some time, the parts that touch would merge with each
        other before either merges with its own token's next part. Of equal
        merges the leftmost comes first.
        """
        after = self._grown(right)
        before = self._grown(left) if left is not None else ([], [])
        if after is None or before is None:
            return False
        ends, starts = before[1], after[0]
        i = j = 0
        while left is not None:
            next_end = self.ranks[ends[i + 1]] if i + 1 < len(ends) else math.inf
            next_start = self.ranks[starts[j + 1]] if j + 1 < len(starts) else math.inf
            joined = self.ranks.get(ends[i] + starts[j], math.inf)
            if joined < next_end and joined <= next_start and joined != math.inf:
                return False
            if next_end == next_start == math.inf:
                break
            if next_end <= next_start:
                i += 1
            else:
                j += 1
        return True

    def _step(self, state: int, byte: int) -> int:
        """Build the transition: the next state and the tokens that are now certain."""
        readings = []
        for last, node, pending in marshal.loads(self._readings[state]):
            node = self._child.get(node << 8 | byte)
            if node is None:
                continue
            token = self._token_at[node]
            if node in self._inner:
                readings.append((last, node, pending))
            if token is not None and self._neighbours(last, token):
                readings.append((token, 0, (*pending, token)))
        certain = 0
        shortest = min((len(p) for _, _, p in readings), default=0)
        while certain < shortest and len({p[certain] for _, _, p in readings}) == 1:
            certain += 1
        emitted = readings[0][2][:certain] if readings else ()
        target = _packed(tuple((last, node, pending[certain:]) for last, node, pending in readings))
        if target not in self._ids:
            self._ids[target] = len(self._readings)
            self._readings.append(target)
        output = self._emitted.setdefault(emitted, len(self._outputs))
        if output == len(self._outputs):
            self._outputs.append(emitted)
        return output << STATE_BITS | self._ids[target]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece. A piece that is itself a token is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        if len(self._readings) > self.max_states:
            self._reset()
        steps, outputs, state, out = self._steps, self._outputs, 0, []
        for byte in piece:
            step = steps[state << 8 | byte]
            state = step & LAST_STATE
            if step > LAST_STATE:
                out += outputs[step >> STATE_BITS]
        for _, node, pending in marshal.loads(self._readings[state]):
            if node == 0:
                return (*out, *pending)
        raise ValueError("the vocabulary lacks a byte of this text")


class Encoder(dict):
    """Token ids by piece of text, as the bytes of 32-bit numbers, kept for the pieces met lately.

    When ``max_pieces`` are held they become the older generation, from which a
    piece returns when it is met again; so common pieces stay and rare ones go.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_pieces: int = MAX_PIECES):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.max_pieces = max_pieces
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= LONGEST_KEPT_PIECE:
            if len(self) >= self.max_pieces:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text or ""))), np.int32)


def decode_stream(tokens: Iterable[bytes]) -> Iterator[str]:
    """Text as far as it is certain after each token; bytes that are no UTF-8 become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for token in tokens:
        yield decoder.decode(token)
    yield decoder.decode(b"", True)


def decode(ids: list[int] | None, token_of: dict[int, bytes]) -> str:
    """The text of the ids, joined some thousand tokens at a time."""
    ids = ids or []
    blocks = (b"".join(map(token_of.__getitem__, ids[at : at + 4096])) for at in range(0, len(ids), 4096))
    return "".join(decode_stream(blocks))


def _shipped(docs: DataFrame, path: str) -> str:
    """Send the vocabulary, a file of fixed size, to all executors; its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, the ids of the whole text.

    A NULL or empty text has no tokens. Strings of special tokens are ordinary
    text. An existing column ``token_ids`` is replaced.
    """
    name = _shipped(docs, ranks_path)
    prepare = lambda: Encoder(read_ranks(SparkFiles.get(name)), pattern).encode
    return with_text_column(docs, "token_ids", "array<int>", prepare, text, keep=f"encode {name} {pattern}")


def decode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of ``docs`` and ``decoded``, the text of ``token_ids``; NULL ids have an empty text.

    Ids outside the vocabulary are an error. An existing column ``decoded`` is replaced.
    """
    name = _shipped(docs, ranks_path)

    def prepare() -> Callable[[list[int] | None], str]:
        token_of = {rank: token for token, rank in read_ranks(SparkFiles.get(name)).items()}
        return lambda ids: decode(ids, token_of)

    return with_text_column(docs, "decoded", "string", prepare, "token_ids")


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All columns of ``docs``, ``token_ids`` and ``decoded``, the text that those ids give.

    The same as encoding and then decoding, in one pass with one worker a task.
    """
    name = _shipped(docs, ranks_path)

    def prepare() -> Callable[[str | None], dict]:
        own = Encoder(read_ranks(SparkFiles.get(name)), pattern)

        def both(value: str | None) -> dict:
            ids = own.encode(value)
            return {"token_ids": ids, "decoded": decode(ids.tolist(), own.transducer.bytes_of)}

        return both

    docs = docs.drop("token_ids", "decoded")
    done = with_text_column(docs, "_tokens", "struct<token_ids:array<int>,decoded:string>", prepare, text, keep=f"both {name} {pattern}")
    return done.select(*docs.columns, "_tokens.*")


def token_digests(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Length and digests of encoded and decoded documents, to compare runs without the texts."""
    return docs.select(
        key,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
