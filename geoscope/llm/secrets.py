"""Secret scanner: known secret shapes, and literals assigned to sensitively named targets.

The assignment part splits source and configuration text into words and reads
``name = literal`` pairs from them (``=``, ``:``, ``:=`` and ``=>``, quoted or
bare, with or without a quoted name).  A name that is assigned another name takes over its literal, so
``k = "..."`` followed by ``db_password = k`` marks the literal of ``k``.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "named")

# The words of source and configuration texts.  A bare value belongs to the sign before it; each
# character is read once, and an escaped one outside of a string opens none.
TOKEN = re.compile(
    r"""(?P<string>\"{3}(?s:\\.|[^\\])*?\"{3}|'{3}(?s:\\.|[^\\])*?'{3}|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
    r"""|(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)"""
    r"""|(?P<sign>:=|=>|[:=])[\x20\t]*+(?P<bare>[^\s"',;(){}\[\]<>&|:=][^\s"',;(){}\[\]]*+)?"""
    r"""|(?P<mark>\\.|[^\s\w])""", re.A)
ENDS, IN_TARGET = frozenset("\n;,(){}"), frozenset("]-")
NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*", re.A)
# Attributes that name what the attribute ``value`` or ``content`` beside them holds.
LABELS, LABELLED = {"key", "name", "id", "property"}, {"value", "content"}
# How strongly a part of a target's name points to a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
             "token": 0.8, "apikey": 0.9, "private": 0.6, "auth": 0.5, "key": 0.5, "signature": 0.4, "salt": 0.4}
# Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)^(?:<.*|\$.*|%.*|\{.*|x+|\*+|\.+|none|null|true|false|undefined|changeme|example.*|your[_-].*|placeholder.*)$")
MIN_SCORE = 1.5
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.I)

Span = tuple[int, int, int, int]


def literal_score(name: str, literal: str) -> float:
    """Name sensitivity times the literal's entropy in bits a character; 0 for short values and placeholders."""
    if len(literal) < MIN_ASSIGNED or " " in literal or PLACEHOLDER.match(literal):
        return 0.0
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+", name)
    weight = max((SENSITIVE.get(p.lower(), 0.0) for p in [*parts, name]), default=0.0)
    n = len(literal)
    return weight * -sum(c / n * math.log2(c / n) for c in Counter(literal).values())


class _Assignments:
    """Pairs names with literals, word by word, and keeps the spans of those that are secrets."""

    def __init__(self, text: str):
        self.text, self.known, self.found = text, {}, set()
        self.names, self.quoted_name, self.in_tag, self.label = [], False, False, None
        self.forget()

    def forget(self) -> None:
        self.targets, self.sign, self.spans, self.quoted, self.open = [], "", [], False, False

    def close(self) -> None:
        """Ends an assignment: its literal is known by the target's name from here on."""
        if self.targets and self.spans:
            value = "".join(self.text[a:b] for a, b in self.spans)
            # Beside the last name there may be a type or a keyword, as in ``var name string = "..."``.
            targets = self.targets if self.quoted and self.sign != ":" else self.targets[-1:]
            last = targets[-1].lower()
            if self.in_tag and last in LABELS:
                self.label = value
            else:
                if self.in_tag and last in LABELLED and self.label:
                    targets = [self.label]
                for name in targets:
                    self.known[name] = self.spans
                    if literal_score(name, value) >= MIN_SCORE:
                        self.found.update(self.spans)
        self.forget()

    def assign(self, sign: str, bare: str | None, span: tuple[int, int]) -> None:
        typed = self.targets and self.sign == ":" and sign == "=" and bare is None and not self.quoted
        if not typed:
            names = self.names
            self.close()
            self.targets = names
        self.sign, self.spans, self.names, self.open = sign, [], [], True
        if bare:
            self.spans, self.open = self.known.get(bare, [span]) if NAME.fullmatch(bare) else [span], False

    def string(self, span: tuple[int, int]) -> None:
        if self.targets and (self.open or (self.quoted and not self.names)):
            self.spans, self.quoted, self.open = [*self.spans, span], True, False
        else:
            self.names, self.quoted_name = [self.text[span[0]: span[1]]], True

    def name(self, name: str) -> None:
        if self.open and self.spans and name in self.known:
            self.spans, self.open = [*self.spans, *self.known[name]], False
        else:
            # A quoted name stands right before its sign.
            self.names, self.quoted_name = [*([] if self.quoted_name else self.names[-2:]), name], False

    def mark(self, mark: str) -> None:
        if mark in ENDS or (mark == ">" and self.in_tag):
            self.close()
            self.names, self.in_tag = [], self.in_tag and mark != ">"
        elif mark == "<" and self.sign != ":":
            self.close()
            self.names, self.in_tag, self.label = [], True, None
        elif mark == "+" and self.spans:
            self.open = True
        elif mark not in IN_TARGET:
            self.names = []


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose own or inherited target names are sensitive.

    Reads strings with escapes and triple quotes, strings joined by ``+`` or
    side by side, declarations with types, and markup attributes.
    """
    if not SENSITIVE_WORD.search(text):
        return []
    pairs, line = _Assignments(text), 0
    for m in TOKEN.finditer(text):
        kind = m.lastgroup
        if "\n" in text[line: m.start()]:
            pairs.mark("\n")
        line = m.end()
        if kind == "string":
            quotes = 3 if m.end() - m.start() >= 6 and text[m.start()] == text[m.start() + 1] else 1
            pairs.string((m.start() + quotes, m.end() - quotes))
        elif kind == "name":
            pairs.name(m[0])
        elif kind == "mark":
            pairs.mark(m[0])
        else:
            pairs.assign(m["sign"], m["bare"], m.span("bare"))
    pairs.close()
    return sorted(pairs.found)


def find_secrets(text: str) -> list[Span]:
    """``(start, kind, end, value start)`` in code points, ordered by start and kind; ``kind`` indexes ``KINDS``."""
    out: list[Span] = []
    if ":" in text or "=" in text:
        out += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
        values = {(s[3], s[2]) for s in out}
        out += [(a, 3, b, a) for a, b in named_literals(text) if (a, b) not in values]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    out += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(out)


def redact(text: str, spans: list[Span], mark: str = "[REDACTED]") -> str:
    """``text`` with every secret value replaced; overlapping values become one mark."""
    out, at, covered = [], 0, -1
    for start, end in sorted((s[3], s[2]) for s in spans):
        if start >= covered:
            out += [text[at:start], mark]
        covered = at = max(covered, end)
    return "".join(out) + text[at:]


def scan_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's secrets and its text without them.

    Returns ``id_col, secrets (array of kind, start, end), redacted``, one row
    for each input row.  Positions count code points, end exclusive.  A null
    text has no secrets and stays null.
    """
    source = documents.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets, clean = [], []
            for text in batch.column(1):
                text = text.as_py()
                spans = find_secrets(text or "")
                secrets.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in spans])
                clean.append(redact(text, spans) if spans else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, found), pa.array(clean, pa.string())], [id_col, "secrets", "redacted"])

    return source.mapInArrow(run, f"`{id_col}` {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted string")


def redact_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every secret value in ``text_col`` replaced by a mark; all rows and other columns stay."""
    names, at = documents.columns, documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(at)]
            clean = pa.array([t and redact(t, find_secrets(t)) for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], clean, *batch.columns[at + 1:]], names)

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by shape, all spans, and a digest of the spans found by shape alone."""
    secrets = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "secrets")
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    shapes = "filter(secrets, s -> s.kind <> 'named')"
    return secrets.selectExpr(
        "doc_id", *(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint) as n_{k}" for k in KINDS[:3]),
        f"sha2(cast({joined.format(shapes)} as binary), 256) as base_sha256", f"{joined.format('secrets')} as spans")
