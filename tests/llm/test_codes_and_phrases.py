"""Vector codes, phrases and BPE ids against brute force and the tokenizers library, on made-up rows that include odd ones."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe_codec, collocations, queries, vector_codes
from ledgerline.llm.double_array import build_trie
from ledgerline.llm.word_encoder import tokenizer_path

DOCS = "doc_id long, text string, lang string, key string, n string"


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


# ---------------------------------------------------------------- BPE


def library_ids(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_library(spark, definition):
    rng = random.Random(5)
    signs = [*"ab'sltrevdm1 \n\t.!é漢ɏ🙂<|>", "<|endoftext|>", "ing", " the", " ", "'ll"]
    texts = [None, "", " ", "a  ", "'s 's\n's x''s don't", "<|endoftext|>s '<|endoftext|>", "a" * 5_000,
             "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6_000)), "word " * 20_000]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 50))) for _ in range(2_000)]
    rows = [(i if i % 7 else None, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    encoded = bpe_codec.encode_texts(spark.createDataFrame(rows + rows[:5], DOCS), definition)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    found = collections.Counter((r.doc_id, r.n_tokens, bytes(r.ids)) for r in encoded.collect())
    expected = [(i if i % 7 else None, len(ids), np.array(ids, "<u4").tobytes()) for i, ids in enumerate(library_ids(definition, texts))]
    assert found == collections.Counter(expected + expected[:5])
    back = collections.Counter(r.text for r in bpe_codec.decode_texts(encoded, definition).collect())
    assert back == collections.Counter(t or "" for t in texts + texts[:5])


def test_decoding_of_cut_and_unknown_ids(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    part = tokenizer.encode("漢").ids[:1]
    lists = [part, part + tokenizer.encode("x").ids, [60_000], [], None]
    rows = [(None if x is None else np.array(x, "<u4").tobytes(),) for x in lists]
    found = [r.text for r in bpe_codec.decode_texts(spark.createDataFrame(rows, "ids binary").coalesce(1), definition).collect()]
    assert found == [tokenizer.decode(x or [], skip_special_tokens=False) for x in lists]


def test_other_tokenizers_are_refused():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="byte-level"):
        bpe_codec.Codec(file.read())


def test_encoding_of_an_empty_table(spark, definition):
    encoded = bpe_codec.encode_texts(spark.createDataFrame([], DOCS), definition)
    assert encoded.count() == 0 == bpe_codec.decode_texts(encoded, definition).count()


# ---------------------------------------------------------------- phrases


def brute_phrases(rows, longest=3, least=10, covered=50, top=2000):
    counts, totals, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        held = collections.Counter()
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            for inner in {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}:
                held[inner] = max(held[inner], a)
        ranked = []
        for phrase, a in frequent.items():
            if held[phrase] and 100 * held[phrase] >= covered * a:
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = ["de", "und", "A", "a", "É", " x", "b\x1cc", "🙂"] + [f"w{i}" for i in range(30)]
    join = [" ", " ", " ", "\t", "  ", ". ", "\n", "!"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice(join) for _ in range(rng.randint(0, 60))), rng.choice(["de", "und", None, "x"]))
            for _ in range(400)]
    return rows + [(None, "de"), ("", None), ("x " * 30_000, "long"), ("...", "de")] + rows[:40]


@pytest.mark.parametrize("options", [{}, {"longest": 4, "least": 3, "covered": 80, "top": 50}, {"longest": 2}])
def test_phrases_equal_brute_force(spark, texts, options, monkeypatch):
    # A small trie, so that many phrases are counted outside it.
    monkeypatch.setattr(collocations, "PHRASES", 500)
    docs = spark.createDataFrame([(i, t, lang, "clash", "clash") for i, (t, lang) in enumerate(texts)], DOCS).repartition(5)
    found = collocations.find_collocations(docs, **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_phrases(texts, **options)


def test_more_phrases_take_no_more_scans(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, lang, "clash", "clash") for i, (t, lang) in enumerate(texts)], DOCS).repartition(5)
    steps, write = [], collocations.written
    monkeypatch.setattr(collocations, "written", lambda df, step: steps.append(step) or write(df, step))
    runs = []
    for phrases in (100_000, 60, 0):
        monkeypatch.setattr(collocations, "PHRASES", phrases)
        assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == brute_phrases(texts)
        runs.append(len(steps))
    assert runs == [runs[0], 2 * runs[0], 3 * runs[0]]


def test_no_phrases(spark):
    rows = [(1, "a b c", "en", None, None), (2, None, None, None, None)]
    assert collocations.find_collocations(spark.createDataFrame(rows, DOCS)).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_trie_finds_exactly_its_sequences():
    rng = np.random.default_rng(4)
    every = np.unique(rng.integers(0, 5_000, (30_000, 2)) // rng.integers(1, 900, (30_000, 1)), axis=0)
    chosen = rng.random(len(every)) < 0.5
    trie = build_trie(every[chosen], 5_000)
    at, states = np.arange(len(every)), np.zeros(len(every), np.int32)
    for column in every.T:
        alive, states = trie.step(states, column[at])
        at = at[alive]
    found = np.full(len(every), -1)
    found[at] = trie.accept[states]
    assert (found == np.where(chosen, np.cumsum(chosen) - 1, -1)).all()


# ---------------------------------------------------------------- vectors


def brute_codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    cut = np.split(whole, parts, axis=1)
    books = [c[:entries].copy() for c in cut]

    def assign():
        far = [((c[:, None] - b[None]) ** 2).sum(2) for c, b in zip(cut, books, strict=True)]
        return np.stack([f.argmin(1) for f in far], 1), sum(f.min(1) for f in far)

    for _ in range(rounds):
        codes, _ = assign()
        for i, book in enumerate(books):
            for entry in set(codes[:, i]):
                own = cut[i][codes[:, i] == entry]
                book[entry] = own.sum(0) // len(own)
    codes, error = assign()
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = collections.Counter()
    for row, e in zip(rows, error, strict=True):
        by_label[row[2]] += int(e)
    return sorted((r[0], bytes(c.astype(np.uint8)), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, codes, error, strict=True))


@pytest.mark.parametrize("scale, count", [(0.3, 900), (0.004, 300), (900.0, 300), (0.3, 5)])
def test_codes_equal_brute_force(spark, scale, count):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(count, 8)) * scale).astype(np.float32)
    vectors[count // 2:count // 2 + 100] = vectors[0]
    rows = [(i, v.tolist(), int(v[0] > 0) or None) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [], 1), (-3, [None] * 8, 1), (-4, [float("nan")] * 8, 1), (-5, [float("inf")] + [0.0] * 7, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("far", F.lit("clash")).repartition(3)
    coded = vector_codes.error_by_label(vector_codes.compress_vectors(table, parts=4, entries=20))
    found = coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in found) == brute_codes(rows, 4, 20, 2)


def test_codes_of_unfit_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError, match="common length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 6, 1)], schema), parts=4)


# ---------------------------------------------------------------- queries


def test_queries_cover_whole_tables(spark, sf001):
    codes = queries.vector_compression(spark, sf001)
    assert codes.count() == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert codes.where("length(code) = 32").count() == codes.count()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    decoded = {r.doc_id: r.decoded_sha256 for r in queries.encoded_texts(spark, sf001).collect()}
    assert decoded == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
