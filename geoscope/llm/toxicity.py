"""Toxic spans from a linear-chain conditional random field, and the document scores they add up to.

Labels exist for documents only.  Words whose documents are mostly toxic give
the token labels: such a word is tagged inside toxic documents.  The field has
two tags; a token is observed through how reliably its word marks toxic
documents.  Forward-backward marginals give each token's probability, and a
document is toxic if any of its tokens is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.llm.tables import stored
from geoscope.llm.words import ALPHANUMERIC, text_slices, word_hashes, word_spans

# Labelled documents read to learn words (expected number), and of these to fit the field.
WORD_DOCUMENTS = 20_000
FIELD_DOCUMENTS = 400
# A word's reliability is the lower 95% bound of the toxic share of its documents, cut into these levels.
LEVELS = (0.3, 0.5, 0.7, 0.9)
TAGGED_FROM = 2
STEPS = 80

Field = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _products(m: np.ndarray) -> np.ndarray:
    """All prefix products of 2x2 matrices (given as 4 rows), each scaled to sum 1, by pairwise combination."""
    n = m.shape[1]
    if n < 2:
        return m

    def times(a, b):
        out = np.stack([a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3], a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3]])
        return out / out.sum(axis=0)

    out = np.empty_like(m)
    odd = _products(times(m[:, 0: n - 1: 2], m[:, 1::2]))
    out[:, 0], out[:, 1::2] = m[:, 0], odd
    out[:, 2::2] = times(odd[:, : len(range(2, n, 2))], m[:, 2::2])
    return out


def marginals(levels: np.ndarray, starts: np.ndarray, emit: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag at every token, and expected tag moves ``[4, tokens]`` into it.

    ``levels`` are the observations of texts laid end to end, ``starts`` their
    first tokens.  ``emit[level]`` and ``move[from, to]`` are log weights.
    """
    seen = np.stack([np.ones(len(levels)), np.exp(emit)[levels]])
    step = np.exp(move)
    m = np.stack([step[0, 0] * seen[0], step[0, 1] * seen[1], step[1, 0] * seen[0], step[1, 1] * seen[1]])
    m[:, starts] = np.concatenate([seen[:, starts], seen[:, starts]])  # a new text forgets the tags before it
    forward = _products(m / m.sum(axis=0))
    alpha = forward[:2] + forward[2:]
    back = m[:, ::-1][[0, 2, 1, 3]]
    suffix = _products(back / back.sum(axis=0))[:, ::-1]  # transposed products from each token to the end
    after = suffix[:2] + suffix[2:]
    beta = np.ones_like(alpha)
    beta[:, :-1] = after[:, 1:]
    both = alpha * beta
    before = np.ones_like(alpha)
    before[:, 1:] = alpha[:, :-1]
    pairs = np.stack([before[i] * m[2 * i + j] * beta[j] for i in (0, 1) for j in (0, 1)])
    pairs /= pairs.sum(axis=0)
    pairs[:, starts] = 0
    return both[1] / both.sum(axis=0), pairs


def fit_field(levels: np.ndarray, starts: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weights that maximise the likelihood of ``tags``, by regularised gradient steps scaled per weight."""
    emit, move = np.zeros(len(LEVELS) + 1), np.zeros((2, 2))
    if not len(levels):
        return emit - 10, move
    inner = np.ones(len(levels), bool)
    inner[starts] = False
    code = np.concatenate([[0], tags[:-1]]) * 2 + tags
    want = np.concatenate([np.bincount(levels, tags, len(emit)), np.bincount(code[inner], minlength=4)])
    scale = np.concatenate([np.bincount(levels, minlength=len(emit)), np.full(4, len(levels))]) + 1.0
    weights, drift = np.zeros(len(want)), np.zeros(len(want))
    for _ in range(STEPS):
        p, pairs = marginals(levels, starts, weights[: len(emit)], weights[len(emit):].reshape(2, 2))
        have = np.concatenate([np.bincount(levels, p, len(emit)), pairs.sum(axis=1)])
        drift = 0.8 * drift + (want - have - 0.01 * weights) / np.sqrt(scale * (np.minimum(want, have) + 1))
        weights = np.clip(weights + 0.5 * drift, -12, 12)
    return weights[: len(emit)], weights[len(emit):].reshape(2, 2)


def _observe(texts: pa.Array, words: np.ndarray, word_levels: np.ndarray) -> Iterator[tuple]:
    """Per slice: first and end row, bytes, word starts and ends, row borders in words, and each word's level."""
    for first, end, data, offsets in text_slices(texts):
        starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
        keys = word_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
        yield first, end, data, starts, ends, rows, np.where(words[at] == keys, word_levels[at], 0)


def fit_toxicity(labelled: DataFrame) -> Field:
    """Learns words and field from ``text, toxic`` (0 or 1): sorted word hashes, their levels, and the log weights.

    Rows without text or label are left out.  Reads about WORD_DOCUMENTS rows, picked by a hash of the text.
    """
    labelled = stored(labelled.select("text", "toxic").filter("text is not null and toxic is not null")
                      .withColumn("pick", F.pmod(F.xxhash64("text"), F.lit(1 << 30))), "labelled")
    share = min(1.0, WORD_DOCUMENTS / max(1, labelled.count()))
    sample = labelled.filter(F.col("pick") < int(share * (1 << 30)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(0)):
                starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
                keys = word_hashes(data, starts, ends).view(np.int64)
                own = [np.unique(keys[a:b]) for a, b in zip(rows[:-1], rows[1:])]
                label = np.repeat(toxic[first:end], [len(k) for k in own])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(label.astype(np.int64))], ["word", "toxic"])

    n, p = F.col("n"), F.col("hits") / F.col("n")
    bound = (p + 1.92 / n - 1.96 * F.sqrt((p * (1 - p) + 0.96 / n) / n)) / (1 + 3.84 / n)
    # Words that reliably mark toxic documents: fewer than the sample has toxic words.
    known = (sample.select("text", "toxic").mapInArrow(words, "word long, toxic long").groupBy("word")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).withColumn("bound", bound).filter(F.col("bound") >= LEVELS[0])
             .select("word", "bound").toPandas())
    keys = np.append(known["word"].to_numpy(np.int64).view(np.uint64), np.uint64(0))
    levels = np.append(np.searchsorted(LEVELS, known["bound"].to_numpy(float), "right"), 0)
    order = np.argsort(keys)
    keys, levels = keys[order], levels[order]

    few = sample.orderBy("pick", "text").limit(FIELD_DOCUMENTS).select("text", "toxic").toArrow().combine_chunks()
    observed, starts, tags, total = [], [], [], 0
    toxic = few.column("toxic").to_numpy()
    texts = few.column("text").combine_chunks() if few.num_rows else pa.array([], pa.string())
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    for first, end, _, _, _, rows, seen in _observe(texts, keys, levels):
        observed.append(seen)
        starts.append(rows[:-1][np.diff(rows) > 0] + total)
        tags.append((seen >= TAGGED_FROM) & (np.repeat(toxic[first:end], np.diff(rows)) == 1))
        total += len(seen)
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return keys, levels, *fit_field(join(observed, np.int64), join(starts, np.int64), join(tags, np.int64))


def score_toxicity(texts: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """``texts`` with ``score`` and ``toxic_spans`` in place of ``text_col``.

    The score is the probability that any token is toxic; null, empty and
    wordless texts score 0.  Spans are the words more likely toxic than not,
    as code point offsets, end exclusive.
    """
    keys, levels, emit, move = field
    others = [f for f in texts.schema.fields if f.name not in (text_col, "score", "toxic_spans")]
    names = [f.name for f in others]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts, ends, rows, seen in _observe(batch.column(len(names)), keys, levels):
                scores, spans = np.zeros(end - first), [[] for _ in range(end - first)]
                if len(seen):
                    p, _ = marginals(seen, rows[:-1][np.diff(rows) > 0], emit, move)
                    clean = np.concatenate([[0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-9)))])
                    scores = np.clip(-np.expm1(np.diff(clean[rows])), 0, 1)
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    found = np.flatnonzero(p > 0.5)
                    owner = np.searchsorted(rows, found, "right") - 1
                    # A row's first byte: the end of all rows before it.
                    begins = np.concatenate([[0], np.cumsum([len(x.as_py().encode()) if x.is_valid else 0 for x in batch.column(len(names)).slice(first, end - first)])]) if len(found) else []
                    for t, row in zip(found.tolist(), owner.tolist()):
                        zero = chars[begins[row]]
                        spans[row].append({"start": int(chars[starts[t]] - zero), "end": int(chars[ends[t]] - zero)})
                yield pa.RecordBatch.from_arrays([*(c.slice(first, end - first) for c in batch.columns[: len(names)]), pa.array(scores), pa.array(spans, span)],
                                                 [*names, "score", "toxic_spans"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "score double, toxic_spans array<struct<start: bigint, end: bigint>>"])
    return texts.select(*(F.col(f"`{n}`") for n in names), text_col).mapInArrow(run, schema)


def sampled_labels(labels: DataFrame, id_col: str = "doc_id", expected: int = WORD_DOCUMENTS) -> DataFrame:
    """About ``expected`` rows of ``labels``, picked by a hash of the id; all if there are fewer."""
    share = min(1.0, expected / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    # The sample's size is bounded, so it goes to the texts and not they to it.
    field = fit_toxicity(documents.join(F.broadcast(sampled_labels(labels)), "doc_id"))
    return score_toxicity(documents, field).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
