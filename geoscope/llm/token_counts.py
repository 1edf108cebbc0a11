"""Token counts without tokenizing: a byte-level BPE vocabulary compiled into a finite-state transducer.

Which token ends at a byte depends only on the token that ends where it starts,
so reading a pre-token byte by byte needs finitely many states.  Each
transition carries by how much it changes the number of tokens so far (it can
fall when a longer token replaces several).  Transitions are compiled the first
time they are needed and kept for the life of the worker.

Pre-token borders follow from neighbouring characters, and at a border every
state map of the transducer is the same constant: its start.  All pre-tokens of
a slice therefore run side by side as one vector, and a prefix sum over them
gives the counts of the texts.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoscope.llm.words import text_slices, word_hashes

# Compiled states kept at most (about 80 MB); beyond, the tables start anew.
MAX_STATES = 1 << 16
# Slots for the counts of pre-tokens met before, as a power of two.
SEEN_BITS = 21
TOKEN_LIMIT = 1024
LETTER, NUMBER, SPACE, OTHER = range(4)


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class CountingTransducer:
    """Deterministic transitions (state, byte) to (state, change of the token count) of one vocabulary."""

    def __init__(self, path: str):
        self.letters = _byte_letters()
        of_letter = {c: b for b, c in enumerate(self.letters)}
        tokenizer = Tokenizer.from_file(path)
        with open(path) as f:
            self.special = [t["content"] for t in json.load(f)["added_tokens"]]
        self.model = tokenizer.model
        words = [w for w in tokenizer.get_vocab(with_added_tokens=False) if all(c in of_letter for c in w)]
        self.tokens = {bytes(of_letter[c] for c in w) for w in words} - {s.encode() for s in self.special}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t) + 1)}
        self.follows = lru_cache(1 << 18)(self._follows)
        self.seen = np.zeros(1 << SEEN_BITS, np.uint64)
        self.seen_counts = np.zeros(1 << SEEN_BITS, np.int64)
        self.restart()

    def restart(self) -> None:
        self.next = np.full((256, 256), -1, np.int32)
        self.change = np.zeros((256, 256), np.int8)
        self.keys = [(b"", ((None, 0),))]
        self.numbers = {self.keys[0]: 0}

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether the encoder leaves ``token`` whole right after ``before`` (None: at the start)."""
        joined = "".join(self.letters[b] for b in (before or b"") + token)
        return len(self.model.tokenize(joined)) == (1 if before is None else 2) and (
            before is None or len(self.model.tokenize(joined)[0].value) == len(before))

    def compile(self, state: int, byte: int) -> None:
        """Adds one transition.

        A state holds the bytes that may still belong to a longer token, and
        for each place where such a token could start the token that ends
        there and the count up to it, relative to the count now.
        """
        tail, marks = self.keys[state]
        tail += bytes([byte])
        last, count = next((tail[s:], m[1] + 1) for s, m in enumerate(marks) if m and tail[s:] in self.tokens and self.follows(m[0], tail[s:]))
        open_at = [s for s in range(len(tail)) if marks[s] and tail[s:] in self.beginnings]
        first = open_at[0] if open_at else len(tail)
        kept = set(open_at)
        marks = tuple((marks[s][0], marks[s][1] - count) if s in kept else None for s in range(first, len(tail))) + ((last, 0),)
        key = (tail[first:], marks)
        number = self.numbers.setdefault(key, len(self.keys))
        if number == len(self.keys):
            self.keys.append(key)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        self.next[state, byte], self.change[state, byte] = number, count

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The token count of every span; equal spans (by a 64-bit hash) run through the transducer once."""
        keys = word_hashes(data, starts, ends, fold_case=False)
        slots = keys >> np.uint64(64 - SEEN_BITS)
        out = self.seen_counts[slots]
        new = np.flatnonzero(self.seen[slots] != keys)
        _, first, again = np.unique(keys[new], return_index=True, return_inverse=True)
        out[new] = self.run(data, starts[new[first]], ends[new[first]])[again]
        self.seen[slots[new]], self.seen_counts[slots[new]] = 0, 0
        once = new[first]
        self.seen[slots[once]] = keys[once]
        self.seen_counts[slots[once]] = out[once]
        return out

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The token count of every span; all spans advance together, one byte a step."""
        if len(self.keys) > MAX_STATES:
            self.restart()
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        starts, active = starts[order], np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
        states, counts = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
        for k, n in enumerate(active.tolist()):
            own, codes = states[:n], data[starts[:n] + k]
            following = self.next[own, codes]
            if following.min() < 0:
                new = np.unique(own[following < 0].astype(np.int64) * 256 + codes[following < 0])
                for pair in new.tolist():
                    self.compile(pair >> 8, pair & 255)
                following = self.next[own, codes]
            counts[:n] += self.change[own, codes]
            states[:n] = following
        out = np.empty_like(counts)
        out[order] = counts
        return out


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    everything = "".join(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, everything):
            out[ord(m[0][0]): ord(m[0][-1]) + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def pre_token_starts(chars: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Indices of the characters that begin a pre-token, for texts laid end to end (``chars``: code points)."""
    n = len(chars)
    kind = _classes()[chars]
    first = np.zeros(n + 4, bool)
    first[row_starts] = True
    first[n:] = True
    ahead = np.concatenate([kind, np.full(4, OTHER, np.uint8)])
    before = np.concatenate([[OTHER], kind[:-1]])
    space, after_space = kind == SPACE, before == SPACE
    after_blank = np.concatenate([[False], chars[:-1] == 32])
    row = first[:n]
    # The last white space before a visible character stands apart, or joins it if it is a blank.
    splits = np.where(space, ~after_space | ((ahead[1: n + 1] != SPACE) & ~first[1: n + 1]), np.where(after_space, ~after_blank, kind != before))
    starts = np.concatenate([row | splits, np.ones(4, bool)])
    padded = np.concatenate([chars, np.zeros(4, chars.dtype)])
    at = np.flatnonzero((chars == 39) & starts[:n])
    same_row = lambda k: ~np.logical_or.reduce([first[at + j] for j in range(1, k + 1)])
    one = np.isin(padded[at + 1], [ord(c) for c in "stmd"]) & same_row(1)
    two = np.isin(padded[at + 1] * 256 + padded[at + 2], [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & same_row(2) & ~one
    for short, size in ((at[one], 2), (at[two], 3)):
        starts[short + 1] = False
        starts[short + size] = True
    return np.flatnonzero(starts[:n])


def count_tokens(transducer: CountingTransducer, texts: pa.Array) -> np.ndarray:
    """The number of tokens of every text; null counts as empty, each special string as one token."""
    out = np.zeros(len(texts), np.int64)
    for first, end, data, offsets in text_slices(texts):
        raw = data.tobytes()
        if any(s.encode() in raw for s in transducer.special):
            pattern = regex.compile("|".join(map(regex.escape, transducer.special)))
            for i in range(first, end):
                parts = pattern.split(texts[i].as_py() or "")
                own = transducer_counts(transducer, *next(text_slices(pa.array(parts), 1 << 62))[2:])
                out[i] = own.sum() + len(parts) - 1
        else:
            out[first:end] = transducer_counts(transducer, data, offsets)
    return out


def transducer_counts(transducer: CountingTransducer, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Token counts of texts given as UTF-8 bytes and offsets."""
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    rows = np.searchsorted(places, offsets)
    starts = places[pre_token_starts(chars, rows[rows < len(chars)])]
    counts = transducer.counts(data, starts, np.append(starts[1:], len(data)))
    return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)])


_load = lru_cache(1)(CountingTransducer)


def with_token_counts(texts: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``texts`` with ``n_tokens`` in place of ``text_col``.

    ``tokenizer_path`` names a byte-level BPE vocabulary with its standard
    splitting; every task reads it.  Nothing is truncated, and no begin or end
    tokens are counted.
    """
    others = [f for f in texts.schema.fields if f.name not in (text_col, "n_tokens")]
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from geoscope.llm import token_counts

        transducer = token_counts._load(tokenizer_path)
        for batch in batches:
            counts = pa.array(token_counts.count_tokens(transducer, batch.column(len(names))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], counts], [*names, "n_tokens"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "n_tokens long"])
    return texts.select(*(F.col(f"`{n}`") for n in names), text_col).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return with_token_counts(sized, path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
