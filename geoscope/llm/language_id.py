"""Language identification that weighs a text against what its page says about itself.

Four sources of evidence are fused by Bayes' rule: the text under byte-trigram
models, the language declared in the markup, the last part of the address, and
what else the host publishes.  Host priors are smoothed towards the host's
domain and that towards the whole table, so a host with few pages leans on its
relatives.  All counts behind the priors come from grouped aggregation over
every row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.llm.tables import set_aside, stored
from geoscope.llm.words import ALPHANUMERIC, text_slices

# Bytes fall into so many symbols: blank, 26 letters, and classes of the bytes beyond ASCII.
SYMBOLS = 64
# Labelled texts read to fit the trigram models (expected number; fewer rows are all read).
TRAINING_TEXTS = 20_000
# A text counts as at most so many independent trigrams: neighbours repeat each other.
EVIDENCE_TRIGRAMS = 60
# Rows of the parent level that a host's or domain's own counts are mixed with.
PRIOR_ROWS = 20.0
MIN_CONFIDENCE = 0.5
# How much the counts of shorter runs weigh in the probability of a trigram's last symbol.
SHORTER_RUNS = 20.0
# A text in a known language may fit so much worse, in nats for each trigram, than the labelled texts on average.
# Plain sentences of news or speech lie up to 3.6 below models of other prose, those in most other languages over 4.5.
MOST_BELOW = 4.0

# Capitals are read as small letters; every other ASCII byte is a blank.
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 + b % 37 if b >= 128 else 0 for b in range(256)], np.int32)

# Languages, the log probability of every trigram's last symbol in each, and how well a text must fit each.
Model = tuple[list[str], np.ndarray, np.ndarray]


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the trigram at every byte, and whether its middle is a letter."""
    b = np.concatenate([_SYMBOL[data], np.zeros(2, np.int32)])
    return (b[:-2] * SYMBOLS + b[1:-1]) * SYMBOLS + b[2:], b[1:-1] != 0


def _smoothed(counts: np.ndarray) -> np.ndarray:
    """Log probability of each trigram's last symbol, leaning on pairs and single symbols where trigrams are rare."""
    pairs = counts.sum(axis=1)
    single = pairs.sum(axis=1)
    p = (single + 0.5) / (single.sum(axis=1, keepdims=True) + 0.5 * SYMBOLS)
    for own in (pairs, counts):
        p = np.expand_dims(p, 1)
        p = (own + SHORTER_RUNS * p) / (own.sum(axis=-1, keepdims=True) + SHORTER_RUNS)
    return np.log(p)


def fit_trigrams(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> Model:
    """Trigram models from ``text, lang``.

    Reads about ``max_texts`` rows, picked by a hash of the text.  Rows without text or language are left out.
    """
    labelled = labelled.select("text", "lang").filter("length(text) > 0 and lang is not null")
    share = min(1.0, max_texts / max(1, labelled.count()))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, _, data, offsets in text_slices(batch.column(0)):
                codes, letters = _trigrams(data)
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    own = counts.setdefault(langs[first + i], np.zeros(SYMBOLS ** 3, np.int64))
                    own += np.bincount(codes[a:b][letters[a:b]], minlength=SYMBOLS ** 3)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(own[at])], ["lang", "bucket", "n"])

    # At most one number for each language and bucket reaches the driver.
    rows = sample.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((len(langs), SYMBOLS ** 3))
    counts[[langs.index(x) for x in rows["lang"]], rows["bucket"].astype(int)] = rows["n"]
    table = _smoothed(counts.reshape(-1, SYMBOLS, SYMBOLS, SYMBOLS)).reshape(counts.shape)
    usual = (counts * table).sum(axis=1) / np.maximum(counts.sum(axis=1), 1)
    return langs, table.astype(np.float32), usual - MOST_BELOW


def text_evidence(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` with ``evidence``, each language's log likelihood, in place of ``text``.

    It is null if the text has no letters or fits no language, such as texts
    in languages without a model and encoded data.
    """
    langs, table, limits = model
    others = [f for f in texts.schema.fields if f.name != "text"]
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(len(names))):
                codes, letters = _trigrams(data)
                n = np.diff(np.concatenate([[0], np.cumsum(letters)])[offsets])
                scores = np.empty((end - first, len(langs)))
                for k in range(len(langs)):
                    sums = np.concatenate([[0.0], np.cumsum(np.where(letters, table[k][codes], 0), dtype=np.float64)])
                    scores[:, k] = np.diff(sums[offsets])
                fits = (n > 0) & (scores > n[:, None] * limits).any(axis=1)
                scores *= np.minimum(1, EVIDENCE_TRIGRAMS / np.maximum(n, 1))[:, None]
                evidence = pa.array([s if f else None for s, f in zip(scores.tolist(), fits.tolist())], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(c.slice(first, end - first) for c in batch.columns[: len(names)]), evidence], [*names, "evidence"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "evidence array<double>"])
    return texts.select(*names, "text").mapInArrow(run, schema)


def _counts(rows: DataFrame, key: str, n_langs: int) -> DataFrame:
    """For each value of ``key`` how many rows look like each language."""
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.array(*(F.count(F.when(F.col("looks") == k, 1)).cast("double") for k in range(n_langs))).alias(f"n_{key}"))


def identify_languages(rows: DataFrame, model: Model, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rows(text, declared, suffix, host, ...)`` with ``language, confidence, text_language`` in place of these columns.

    ``declared`` is the language named in the markup, ``suffix`` the last part
    of the address.  Missing evidence (null) is left out.  A text without
    letters or in none of the languages is rejected: its language is null and
    its confidence 0.  The language is also null where the best one stays
    below ``min_confidence``.  Other columns are kept, but for those named as a
    result.
    """
    langs = model[0]
    rows, kept = set_aside(rows, ["text", "declared", "suffix", "host"], ["language", "confidence", "text_language"])
    if not langs:
        return rows.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"))
    looks = F.array_position("evidence", F.array_max("evidence")).cast("int") - 1
    seen = stored(text_evidence(rows, model).withColumns({"looks": looks, "domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)}), "text_evidence")
    n = len(langs)
    whole = seen.agg(F.array(*(F.count(F.when(F.col("looks") == k, 1)).cast("double") for k in range(n))).alias("n")).first()["n"]
    share = [(c + 1) / (sum(whole) + n) for c in whole]
    base = F.array(*map(F.lit, share))

    def smoothed(own: str, parent):
        """Own counts mixed with PRIOR_ROWS rows of the parent's shares."""
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        mixed = F.zip_with(own, parent, lambda c, p: (c + PRIOR_ROWS * p) / (total + PRIOR_ROWS))
        return F.coalesce(mixed, parent)

    for key in ("declared", "suffix", "domain", "host"):
        seen = seen.join(_counts(seen, key, n), key, "left")
    prior = smoothed("n_host", smoothed("n_domain", base))
    # P(value | language) is in proportion to P(language | value) / P(language).
    parts = [F.col("evidence"), F.transform(prior, F.ln)]
    parts += [F.transform(F.zip_with(smoothed(f"n_{key}", base), base, lambda a, b: a / b), F.ln) for key in ("declared", "suffix")]
    fused = parts[0]
    for p in parts[1:]:
        fused = F.zip_with(fused, p, lambda a, b: a + b)
    names = F.array(*map(F.lit, langs))
    best = F.array_max("fused")
    confidence = F.when(F.col("fused").isNull(), 0.0).otherwise(1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best)))
    return (seen.withColumn("fused", fused).withColumn("confidence", confidence)
            .select(*kept, F.when(F.col("confidence") >= min_confidence, F.get(names, F.array_position("fused", best).cast("int") - 1)).alias("language"),
                    "confidence", F.get(names, F.col("looks")).alias("text_language")))


def document_evidence(documents: DataFrame) -> DataFrame:
    """Documents carry no markup and no address; their source stands for the host."""
    none = F.lit(None).cast("string")
    return documents.select("doc_id", "text", none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """The visible text, declared language, address suffix and host of raw web pages."""
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    some = lambda c: F.when(c != "", c)
    return pages.select("page_id", text.alias("text"), some(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1))).alias("declared"),
                        some(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"), some(host).alias("host"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document and every web page; ``doc_id`` or ``page_id`` tells which it is."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    both = document_evidence(documents).unionByName(page_evidence(spark.read.parquet(f"{sf_dir}/pages.parquet")), allowMissingColumns=True)
    return identify_languages(both, fit_trigrams(documents))
