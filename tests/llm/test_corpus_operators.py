"""The corpus operators against plain Python over small rows made up for these tests, odd ones included."""

import hashlib
import os
import random
import re
import time
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoscope.llm import (
    bpe_codec, decontaminate, fingerprints, jaccard_join, language_id, secrets, token_counts, toxicity, url_filter,
)
from geoscope.llm.tables import components

random.seed(11)
WORDS = ["".join(random.choice("abcdefgé") for _ in range(random.randint(2, 5))) for _ in range(400)]


def _text(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def _edited(text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


def _capitals(text):
    """ASCII letters in capitals; é stays another letter than É."""
    return re.sub("[a-z]+", lambda m: m[0].upper(), text)


BASE, PASSAGE = _text(200), _text(70)
TEXTS = [BASE, BASE, _capitals(BASE), *(_edited(BASE, k) for k in (1, 3, 5, 8, 20)), None, "", " \n ", "one", "one two", "one  two", "a b c d e", "a b c d e f",
         *(_text(30) + " " + PASSAGE + " " + _text(40) for _ in range(4)), PASSAGE, _text(5000), "x" * 5000, "b a. c!\nd|e", *(_text(9) for _ in range(4))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (None, "no id at all here"), (3, TEXTS[3]), (5, "another text under id five")]
    return spark.createDataFrame([(i, t, "spare") for i, t in rows], "doc_id long, text string, id string").repartition(3)


def _ids(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def _shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_jaccard_join_equals_all_pairs(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    sets, group = [_shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    want = sorted(((i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))), key=str)
    assert _ids(jaccard_join.link_documents(table), "doc_id", "n_shingles", "component_id") == want


def test_one_of_each_group_stays(docs):
    kept = [r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()]
    assert 0 in kept and not {1, 2, 3} & set(kept) and {8, 9, 10} <= set(kept)
    assert kept.count(5) == 1


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(hash((k, 1)), hash((k + 1, 1))) for k in range(30)], "a long, b long")
    assert len({r.root for r in components(spark, edges).collect()}) == 1


def test_benchmark_passages_are_found_word_by_word(spark, docs):
    items = spark.createDataFrame([(1, _capitals(PASSAGE)), (2, "One, two"), (3, None), (4, "...")], "item_id long, text string")
    rows = {(r.doc_id, r.n_words): (len(r.hit_words), r["items"]) for r in decontaminate.benchmark_hits(docs, items).collect()}
    assert all(rows[i, 140] == (70, ["1"]) for i in range(16, 20))
    assert rows[12, 2] == rows[13, 2] == (2, ["2"]) and rows[8, 0] == (0, []) and rows[0, 200] == (0, [])
    assert decontaminate.benchmark_hits(docs, items).count() == docs.count()
    assert decontaminate.benchmark_hits(docs, items.limit(0)).filter("size(items) > 0").count() == 0


@pytest.mark.parametrize("broadcast_bytes", [decontaminate.MAX_ANCHOR_BYTES, 0])
def test_benchmark_hits_equal_a_search_of_all_windows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "MAX_ANCHOR_BYTES", broadcast_bytes)
    rng = random.Random(6)
    few = ["a", "B", "c1", "é", "É"]
    # Few words make windows repeat, overlap and share anchors.
    text = lambda n: "".join(rng.choice(few) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(1, text(30)), (2, text(12)), (2, text(9)), (3, "É b"), (4, ""), (5, None), (6, "a")]
    cut = lambda t: [w for w in re.split("[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(i, text(20) + _capitals(items[i % 3][1]) + text(9)) for i in range(60, 90)] + [(None, items[0][1]), (None, items[0][1]), (7, None), (7, ""), (8, "é b É b")]
    windows = {(tuple(w[i: i + 10]), str(k)) for k, t in items for w in [cut(t)] if w for i in range(max(1, len(w) - 9))}
    want = []
    for i, t in docs:
        words, hit, found = cut(t), set(), set()
        for window, item in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at: at + len(window)]) == window:
                    hit |= {*range(at, at + len(window))}
                    found.add(item)
        want.append((str(i), len(words), sorted(hit), sorted(found)))
    rows = decontaminate.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.hit_words, r["items"]) for r in rows) == sorted(want)
    assert any(len(h) > 25 for _, _, h, _ in want)


def test_language_follows_text_and_falls_back_on_declarations(spark):
    rows = [("the house and the garden of the king " * 3, "en"), ("das haus und der garten des königs " * 3, "de")] * 20
    model = language_id.fit_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    pages = spark.createDataFrame([(1, "the king and the house", "en", "uk", "a.uk"), (2, "und der könig des hauses", None, None, None), (3, None, "de", "de", "b.de"),
                                   (4, "12 !", None, None, None)], "page_id long, text string, declared string, suffix string, host string")
    assert _ids(language_id.identify_languages(pages, model), "page_id", "language") == [(1, "en"), (2, "de"), (3, None), (4, None)]


def test_texts_in_unknown_languages_are_rejected(spark):
    rows = [("the house and the garden of the king " * 3, "en"), ("das haus und der garten des königs " * 3, "de")] * 20
    model = language_id.fit_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    # The last text is made-up encoded data.
    texts = ["the garden and the house", "kaikki ihmiset syntyvät vapaina ja tasavertaisina", "Все люди рождаются свободными", "人人生而自由", "qZx81kPq0vTrLw93HsYbNcJuQmXe"]
    table = spark.createDataFrame([(i, t, "en", None, "a") for i, t in enumerate(texts)], "page_id long, text string, declared string, suffix string, host string")
    assert _ids(language_id.identify_languages(table, model), "page_id", "language") == [(0, "en"), *((i, None) for i in range(1, 5))]


def test_plain_sentences_are_kept_and_other_languages_rejected(spark, data_root):
    """Models learnt from one kind of prose must not reject another."""
    known = ["The weather was cold and the children stayed at home.", "We hold these truths to be self-evident, that all men are created equal.",
             "Please send me the report before Friday so that we can discuss it.", "Alle Menschen sind frei und gleich an Würde und Rechten geboren.",
             "Das Wetter war gestern schlecht, deshalb blieben wir zu Hause.", "Todos los seres humanos nacen libres e iguales en dignidad y derechos.",
             "El perro corre por el parque todas las mañanas.", "Tous les êtres humains naissent libres et égaux en dignité et en droits.",
             "Le chat dort sur le canapé pendant toute la journée."]
    others = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti.",
              "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności.", "Minden emberi lény szabadon születik és egyenlő méltósága és joga van.",
              "Все люди рождаются свободными", "人人生而自由，在尊严和权利上一律平等。", "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar."]
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    texts = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(known + others)], "page_id long, text string, declared string, suffix string, host string")
    found = dict(_ids(language_id.identify_languages(texts, language_id.fit_trigrams(documents)), "page_id", "language"))
    assert [i for i in range(len(known)) if found[i] is None] == [] and {found[i] for i in range(len(known), len(found))} == {None}
    assert [found[i] for i in (0, 2, 5, 6, 7, 8)] == ["en", "en", "es", "es", "fr", "fr"]


def test_token_counts_equal_the_tokenizer_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = ["'s", "'ll", " ", "  ", "\n", "the", " The", "12", "é", "!?", "\t", "<|endoftext|>", "日本", "😀", "'"]
    texts = [*(t or "" for t in TEXTS), *("".join(random.choices(parts, k=12)) for _ in range(500))]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(token_counts.CountingTransducer(path), pa.array(texts)).tolist() == want


def test_chunked_encoding_equals_whole_encoding_and_decodes_back(docs):
    path = bpe_codec.ranks_file()
    encoding = bpe_codec.load_encoding(path)
    for text in [t for t in TEXTS if t] + ["  \n\n b" * 300]:
        assert [i for p in bpe_codec.pieces(text, 200, 40) for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
    rows = bpe_codec.decode_ids(bpe_codec.encode_texts(docs, path), path).join(docs.select("doc_id", "text"), "doc_id").filter("doc_id not in (3, 5)")
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows.collect())


def test_secrets_by_shape_and_by_assignment():
    # Invented credentials.
    text = 'k = "Zx81kPq0vTr"\ndb_password = k\nAPI_KEY: "abcdefgh1" token=short AKIAABCDEFGHIJKLMN ' + "0f" * 16
    kinds = [(secrets.KINDS[k], text[a:b]) for a, k, b, _ in secrets.find_secrets(text)]
    assert kinds == [("named", "Zx81kPq0vTr"), ("assign", 'API_KEY: "abcdefgh1'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0f" * 16)]
    assert "abcdefgh1" not in secrets.redact(text, secrets.find_secrets(text))


@pytest.mark.parametrize("declaration", [
    'api_secret: str = "{}"', 'api_secret: Optional[str] = "{}"', "const apiSecret: string | null = '{}';", 'let api_secret: &\'static str = "{}";', 'let apiSecret: String? = "{}"',
    'val apiSecret: String = "{}"', 'var apiToken string = "{}"', 'const apiToken Kind = "{}"', '\tapiToken string = "{}"', 'const string ApiToken = "{}";', "--db-password={}",
    "x" * 100 + '_password = "{}"'])
def test_secrets_in_declarations(declaration):
    # An invented credential.
    text = declaration.format("Zx81kPq0vTr")
    assert "Zx81kPq0vTr" not in secrets.redact(text, secrets.find_secrets(text))


@pytest.mark.parametrize("line", [
    r'db_password = "ab\"{}"', 'db_password = """{}"""', "db_password = \'\'\'\n{}\'\'\'", '<add key="DbPassphrase" value="{}"/>', '<meta content="x" name="y"><input name="api_token" value="{}">',
    'db_password = "Zq7" + "{}"', 'k = "{}"\nother = 1\ndb_password = "a" + k', 'config["db_password"] = "{}"', '{{"a": "b", "client_secret": "{}"}}', 'user=me db_passphrase={}', 'Option: x\nlet api_secret: Option<String> = "{}"'])
def test_secrets_in_strings_of_all_kinds(line):
    # An invented credential.
    text = line.format("Zx81kPq0vTr")
    clean = secrets.redact(text, secrets.find_secrets(text))
    assert "Zx81kPq0vTr" not in clean and ("DbPassphrase" in clean) == ("DbPassphrase" in text)


@pytest.mark.parametrize("text", ["The key: a monkey said the password was = nothing", 'the "token" ring = "abcdefghij"', "author = somebodyelse", "see token. Then x: abcdefghijkl"])
def test_prose_holds_no_named_literals(text):
    assert secrets.named_literals(text) == []


@pytest.mark.parametrize("part", ["a:b | ", "\\'", "key = '", '"""', "token: &<", "password.", "x="])
def test_long_lines_are_read_in_one_pass(part):
    text = "key " + part * (1_000_000 // len(part))
    begin = time.process_time()
    secrets.find_secrets(text)
    assert time.process_time() - begin < 3


def test_redacted_documents_keep_rows_and_columns(spark):
    # An invented credential.
    rows = [(1, 'db_password = "Zx81kPq0vTr"', "a"), (1, None, "b"), (None, "", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, redacted string")
    assert _ids(secrets.redact_documents(table), "doc_id", "text", "redacted") == sorted([(1, 'db_password = "[REDACTED]"', "a"), *rows[1:]], key=str)


def test_toxic_words_are_learnt_and_located(spark):
    rows = [(f"{_text(20)} {'blarg' if i % 4 == 0 else 'fine'} {_text(10)}", int(i % 4 == 0)) for i in range(400)]
    field = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = spark.createDataFrame([(1, "é you blarg"), (2, "you fine"), (3, None), (4, "")], "doc_id long, text string")
    scored = {r.doc_id: (r.score >= 0.5, [tuple(s) for s in r.toxic_spans]) for r in toxicity.score_toxicity(texts, field).collect()}
    assert scored == {1: (True, [(6, 11)]), 2: (False, []), 3: (False, []), 4: (False, [])}


def test_peeling_recovers_the_differing_paragraphs(spark):
    rows = [("a. b. c", "a. b. d"), (None, ""), ("x\ny", "x\ny"), (". ".join(map(str, range(300))), ". ".join(map(str, range(200, 420)))),
            *((". ".join(random.sample(WORDS, 9)), ". ".join(random.sample(WORDS, 9))) for _ in range(200))]
    both = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string").select(
        "i", *(fingerprints.paragraph_digests(F.col(c)).alias(c) for c in ("a", "b")))
    want = sorted((r.i, x, 1 if x in r.a else -1) for r in both.collect() for x in {*r.a} ^ {*r.b})
    for attempt in (0, 1):
        found = fingerprints.differing_digests(both, ["i"], attempt).collect()
        stuck = {r.i for r in found if not r.found}
        assert len(stuck) <= 1
        assert sorted((r.i, r.x, r.n) for r in found if r.i not in stuck) == [w for w in want if w[0] not in stuck]


def test_fingerprints_of_documents_and_edited_versions(spark, tmp_path, monkeypatch):
    # Few cells make some sketches resist, so that larger ones follow.
    monkeypatch.setattr(fingerprints, "MIN_CELLS", 2)
    monkeypatch.setattr(fingerprints, "CELLS_PER_ITEM", 1)
    texts = ["", None, "a. b. c. d", "a. b. c. d", *(". ".join(random.choices(WORDS[:60], k=random.randint(1, 40))) for _ in range(150)), "日本😀. x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(fingerprints.document_fingerprints(spark, str(tmp_path)).collect())
    parts = lambda t: {*re.split(fingerprints.BREAKS, t)} - {""}
    near = lambda a, b: len(parts(a) & parts(b)) / len(parts(a) | parts(b)) if parts(a) | parts(b) else 1.0
    texts = [t or "" for t in texts]
    for r, text, following in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited, r.near_next) == pytest.approx((near(text, edited), near(text, following)))
        assert (r.fingerprint == r.edited_fingerprint) == (parts(text) == parts(edited))
    assert rows[2].fingerprint == rows[3].fingerprint and rows[0].fingerprint == rows[1].fingerprint == fingerprints.EMPTY


def test_next_text_goes_round(spark):
    table = spark.createDataFrame([(i * i, f"t{i}") for i in range(40)], "doc_id long, text string")
    for groups in (None, 1, 6):
        assert {r.text: r.next_text for r in fingerprints.with_next_text(table, groups).collect()} == {f"t{i}": f"t{(i + 1) % 40}" for i in range(40)}


def test_url_rules_and_learnt_verdicts(spark):
    urls = ["https://a.example.ORG/es/1", "http://example.org/en/12?x=1", "http://x.org", "http://x.org/", "http://b.com/de/1", "http://b.com/fr/1#t", "http://c.net/en", None, "none"]
    judged = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"))
    rows = {r.page_id: r for r in judged.collect()}
    assert [rows[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", None, "org/", "com/de/", "com/fr/", None, None, None]
    assert [rows[i].verdict for i in (0, 1, 3, 4, 5)] == ["block", "block", "allow", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[7].host, rows[8].path) == ("a.example.org", "/es/1", "", "")


def test_columns_with_names_of_inner_steps_are_kept(spark):
    inner = ["looks", "domain", "evidence", "fused", "n_host", "label", "length", "suffix_blocked", "features", "in_all", "prediction", "a.b"]
    with_columns = lambda rows, names: spark.createDataFrame([(*r, *(f"own {c}" for c in inner), "old") for r in rows], [*names, *inner, "language" if "text" in names else "verdict"])
    model = language_id.fit_trigrams(spark.createDataFrame([("the house and the garden of the king " * 3, "en"), ("das haus und der garten des königs " * 3, "de")] * 20, "text string, lang string"))
    texts = with_columns([("the king and the house", "en", "uk", "a.uk"), ("12", "de", "de", "b.de")], ["text", "declared", "suffix", "host"])
    urls = with_columns([(u,) for u in ("http://x.org/", "http://b.com/de/1", "http://c.net/en")], ["url"])
    for found, results in ((language_id.identify_languages(texts, model), ["language", "confidence", "text_language"]),
                           (language_id.identify_languages(texts, language_id.fit_trigrams(texts.selectExpr("text", "language as lang").limit(0))), ["language", "confidence", "text_language"]),
                           (url_filter.filter_urls(urls), ["host", "path", "rule", "verdict"])):
        assert found.columns == [*inner, *results]
        assert all(list(r)[: len(inner)] == [f"own {c}" for c in inner] and r[results[0]] != "old" and r[results[-1]] != "old" for r in found.collect())
    assert language_id.identify_languages(texts.limit(0), model).count() == 0
