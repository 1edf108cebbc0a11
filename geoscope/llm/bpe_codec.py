"""Byte-level BPE encoding of whole texts, and decoding back to the same bytes.

A long text is cut into overlapping chunks that are split into pre-tokens
independently.  A chunk that starts inside a word splits it wrongly at first,
but soon its borders fall on those of the chunk before; the first such border
in the overlap is where the two are stitched.  The stitched pieces are encoded
one after another.  Ids are packed as little-endian unsigned 32-bit integers.
"""

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank on each line."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _borders(text: str, start: int, end: int, of: int) -> list[int]:
    """Pre-token starts at or after ``of`` that follow a visible character, when splitting begins at ``start``."""
    return [m.start() for m in regex.finditer(PATTERN, text, pos=start, endpos=end) if m.start() >= of and m.start() and not text[m.start() - 1].isspace()]


def pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """``text`` cut at true pre-token borders, about one cut for each ``chunk`` characters.

    Where an overlap holds no common border (one endless word), the two
    chunks stay one piece.
    """
    cuts, start = [0], 0
    for at in range(chunk, len(text) - overlap, chunk):
        before = _borders(text, start, at + overlap, at)
        after = set(_borders(text, at, at + overlap, at + 1))
        both = next((b for b in before if b in after), None)
        if both is not None:
            cuts.append(both)
            start = both
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode_texts(texts: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``texts`` with ``token_ids`` (packed) and ``n_tokens`` in place of ``text_col``; null reads as empty.

    ``ranks_path`` is read by every task, so all machines need the file.
    """
    others = [f for f in texts.schema.fields if f.name not in (text_col, "token_ids", "n_tokens")]
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            ids = []
            for text in batch.column(len(names)):
                parts = [encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text.as_py() or "")]
                ids.append(np.concatenate(parts).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                                             [*names, "token_ids", "n_tokens"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "token_ids binary", "n_tokens long"])
    return texts.select(*(F.col(f"`{n}`") for n in names), text_col).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its packed ``token_ids`` stand for; null reads as no ids, an earlier ``decoded`` is replaced."""
    encoded = encoded.drop("decoded")
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        at = names.index("token_ids")
        for batch in batches:
            decoded = [encoding.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields), "decoded binary"])
    return encoded.mapInArrow(run, schema)


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder (default: the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = ranks_file()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(documents, path), path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
