"""Corpus operators against brute force, round trips and held-out accuracy, on small rows that include odd ones."""

import collections
import hashlib
import math
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    decontamination, language_id, packing, quality_rules, queries, repeated_passages, similarity_join, token_counts,
    token_store, url_filter,
)
from ledgerline.llm.tables import written
from ledgerline.llm.text import words
from ledgerline.llm.word_encoder import WordEncoder, tokenizer_path
from ledgerline.sources.tables import read_table, run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, bundle string"


def small(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, nulls, blanks, repeated rows and a very long text."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "don't", "A.", "x y", "🙂"]
    base = [" ".join(rng.choices(vocabulary, k=90)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "one two three four", "a " * 60, "<|endoftext|> a  <|endoftext|>b", " ".join(rng.choices(vocabulary, k=30_000))]
    for _ in range(120):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    found = [(i, text, rng.choice(["en", None]), None, "clash", "clash") for i, text in enumerate(texts)]
    return found + found[:9]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(found):
    return sorted(map(tuple, found), key=str)


def test_token_counts_equal_the_library(docs, rows, none):
    definition = Path(tokenizer_path("byte_bpe_50k.json")).read_text()
    tokenizer = Tokenizer.from_str(definition)
    expected = [(r[0], len((r[1] or "").encode()), n := len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids), n > 1024) for r in rows]
    assert ordered(token_counts.count_tokens(docs, definition).collect()) == ordered(expected)
    assert token_counts.count_tokens(none, definition).count() == 0


def test_repeats_equal_brute_force(docs, rows, none):
    texts = [WORD.findall(r[1] or "") for r in rows]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = []
    for row, words in zip(rows, texts, strict=True):
        gone = [False] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected.append((row[0], len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert ordered(repeated_passages.repeated_words(docs).collect()) == ordered(expected)
    left = repeated_passages.drop_repeats(docs)
    assert left.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in left.collect()) == sum(n - gone for _, n, gone, _ in expected)
    assert repeated_passages.repeated_words(none).count() == 0


def test_repeats_are_cut_where_other_columns_end_batches_early(spark):
    """Made-up texts beside a wide column."""
    rng = random.Random(4)
    passages = [" ".join(f"p{rng.randint(0, 9999)}" for _ in range(40)) for _ in range(30)]
    texts = [f"{passages[i % 30]} own{i}" for i in range(60)]
    path = f"{run_folder(spark, 'wide-documents')}.parquet"
    spark.createDataFrame([(i, text, "x" * 3000) for i, text in enumerate(texts)], "doc_id long, text string, other string").coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "10000")
    try:
        left = {r.doc_id: r.text for r in repeated_passages.drop_repeats(spark.read.parquet(path)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert left == {i: f"own{i}" for i in range(60)}


def test_repeats_are_not_told_to_other_documents():
    told = np.zeros(0, np.uint64)
    with pytest.raises(RuntimeError, match="other rows"):
        repeated_passages._covered(words(pa.array(["one two"])), 2, told)


@pytest.mark.parametrize("frequent", [similarity_join.FREQUENT, 10])
def test_similar_documents_equal_brute_force(docs, rows, none, frequent):
    sets = []
    for row in rows:
        words = WORD.findall(small(row[1]))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        least[find(i)] = min(least.get(find(i), 1 << 60), row[0])
    expected = [(row[0], len(sets[i]), least[find(i)]) for i, row in enumerate(rows)]
    assert ordered(similarity_join.similar_documents(docs, frequent=frequent).collect()) == ordered(expected)
    if frequent == 10:
        assert similarity_join.similar_documents(none).count() == 0


def test_encoder_keeps_common_words_for_the_next_texts():
    definition = Path(tokenizer_path("word_bpe_49k.json")).read_text()
    tokenizer, encoder = Tokenizer.from_str(definition), WordEncoder(definition)
    for kept, text in enumerate(("harbour unseen", "harbour lantern", "lantern harbour quarry")):
        found, bounds = encoder.encode(pa.array([text, None]), 2)
        assert found.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2, 2] and bounds[-1] == len(found)
        if kept:
            encoder.keep_common()
            assert len(encoder.keys) == 1


def test_packing_and_store_keep_every_id(spark, docs, rows, none):
    definition = Path(tokenizer_path("word_bpe_49k.json")).read_text()
    tokenizer = Tokenizer.from_str(definition)
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in rows}
    pieces = packing.pack_documents(docs, definition, 2).collect()
    assert all(bytes(p.ids) == ids[p.doc_id][p.start:p.start + p.length].tobytes() for p in pieces)
    assert sum(p.length for p in pieces) == sum(len(ids[r[0]]) for r in rows)
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(own)])]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack_documents(none, definition, 2).count() == 0
    path = run_folder(spark, "test-store")
    token_store.write_token_store(docs, path, definition, 2)
    stored = token_store.read_token_store(spark, path).orderBy("start").collect()
    assert [s.doc_id for s in stored] == sorted(r[0] for r in rows)
    assert all(bytes(s.ids) == ids[s.doc_id].tobytes() for s in stored)
    assert [s.start for s in stored] == [0, *np.cumsum([s.n_tokens for s in stored])[:-1]]
    assert {r.doc_id for r in token_store.read_token_store(spark, path, [7, 12]).collect()} == {7, 12}
    token_store.write_token_store(none, f"{path}-empty", definition, 2)
    assert token_store.read_token_store(spark, f"{path}-empty").count() == 0


def test_dictionary_samples_cover_whole_documents(spark, sf01):
    ids = np.arange(100_000)
    spread = token_store._spread(ids)
    assert len(spread) == token_store.SAMPLE_IDS and spread[0] == 0 and spread[-1] == 99_999
    assert token_store._spread(ids[:50]).tolist() == list(range(50))
    docs = read_table(spark, sf01, "documents")
    sampled = token_store._sampled(docs, "text")
    assert sampled.count() == min(docs.count(), token_store.SAMPLE_DOCUMENTS)
    plan = sampled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<text:string>") == plan.count("ReadSchema: struct<>") == 1


def test_leaks_are_found_with_replaced_words(spark, none):
    rng = random.Random(8)
    items = [[f"i{rng.randint(0, 900)}" for _ in range(n)] for n in (3, 16, 40, 40)]
    
    def noise(n):
        return [f"n{rng.randint(0, 900)}" for _ in range(n)]

    changed = [*items[2][:9], "other", *items[2][10:25], "word", *items[2][26:]]
    texts = [noise(50) + items[1] + noise(9), noise(5) + changed, noise(4) + items[0], noise(80), items[3][:12] + noise(40)]
    docs = spark.createDataFrame([*((i, " ".join(t).upper()) for i, t in enumerate(texts)), (9, None), (10, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.leaked_items(docs, bench).collect()
    assert ordered((r.doc_id, r.item_id, r.start_word, r.matched_words) for r in found) == [(0, 1, 50, 16), (1, 2, 5, 38), (2, 0, 4, 3)]
    assert decontamination.leaked_items(none, bench).count() == decontamination.leaked_items(docs, none.selectExpr("doc_id item_id", "text")).count() == 0


def test_leaks_are_found_whichever_words_were_replaced():
    """Made-up items of every length, with as many words replaced as a leak allows: at random and by regular patterns."""
    rng = random.Random(9)
    items, texts = [], []
    for n in [*range(1, 71)] * 6:
        item = [f"i{len(items)}x{i}" for i in range(n)]
        spare = n - math.ceil(0.6 * min(n, 50))
        step, first = rng.choice([(2, 0), (2, 1), (3, 0), (3, 2), (5, 1)]), rng.random() < 0.5
        places = [*range(step[1], n, step[0])] if first else []
        places += rng.sample(sorted({*range(n)} - {*places}), n - len(places))
        gone = {*places[:spare]}
        items.append(" ".join(item))
        texts.append(" ".join(["before", *("other" if i in gone else w for i, w in enumerate(item)), "after"]))
    known = decontamination.Benchmark(items, decontamination.SEEDS, decontamination.MATCHED)
    document, item, _, count = known.overlaps(words(pa.array(texts), lower=True))
    assert document.tolist() == item.tolist() == [*range(len(items))]
    assert count.tolist() == [math.ceil(0.6 * min(len(i.split()), 50)) for i in items]


def test_quality_rules_keep_labelled_good_documents(spark, sf01, docs, none):
    judged = queries.document_quality(spark, sf01).join(read_table(spark, sf01, "labels"), "doc_id").where("not base_failed")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1
    assert quality_rules.judge_documents(docs).count() == docs.count()
    assert quality_rules.judge_documents(none).count() == 0


def test_small_sources_are_judged_by_their_language_or_the_corpus(spark):
    """Made-up texts; some of the small sources' are full of symbols."""
    rng = random.Random(7)

    def text(odd):
        return " ".join(rng.choice(["<|#$%&*>", "#$%&*|<>"]) + str(rng.randint(0, 999)) if odd else f"word{rng.randint(0, 999)}" for _ in range(80))

    groups = [("en", "web", 150, 0), ("en", "new", 60, 5), (None, None, 120, 0), ("de", "new", 20, 3)]
    found = [(f"{lang}-{source}-{i < odd}", text(i < odd), lang, source) for lang, source, n, odd in groups for i in range(n)]
    judged = quality_rules.judge_documents(spark.createDataFrame(found, "doc_id string, text string, lang string, source string")).collect()
    assert len(judged) == 350 and all(r.distance is not None for r in judged)
    assert all(r.kept != r.doc_id.endswith("True") for r in judged)


def test_languages_of_held_out_documents(spark, sf01, none, docs):
    known = read_table(spark, sf01, "documents").select("doc_id", "lang").where("lang is not null")
    found = queries.document_languages(spark, sf01).join(known, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    odd = {r.doc_id: r for r in language_id.identify_languages(docs.withColumn("held", F.lit(None).cast("boolean")), "held").collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2))
    assert language_id.identify_languages(none.withColumn("held", F.lit(False)), "held").count() == 0


def test_addresses(spark):
    """The labelled addresses are made up for the test."""
    labelled = spark.createDataFrame(
        [(f"http://{n}.test/{i}", n.startswith("casino")) for n in ("casino-a", "casino-b", "garden", "museum") for i in range(5)] + [(None, None)],
        "url string, blocked boolean")
    urls = ["HTTP://WWW.Example.ORG/en/1?x", "http://casino-x.test/", "http://x.org", "no address", None, "ftp://gardens.test#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_addresses(pages, labelled, {"org/": "allow", "example.org/en/1": "block"}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("www.example.org", "/en/1", "example.org/en/1", "block"), ("casino-x.test", "/", None, "block"), ("x.org", "", None, found[2].verdict),
        ("", "", None, found[3].verdict), ("", "", None, found[4].verdict), ("gardens.test", "", None, "allow")]


def test_pipeline(spark, sf01):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, sf01)
    labels = read_table(spark, sf01, "labels")
    kept = pieces.select("doc_id").distinct().join(labels, "doc_id")
    assert kept.where("quality = 0").count() < 5 < 200 < kept.where("quality = 1").count()


def stored_rows(spark, rows, schema):
    path = f"{run_folder(spark, 'test-documents')}.parquet"
    spark.createDataFrame(rows, schema).repartition(6).write.parquet(path)
    return spark.read.parquet(path)


def test_pipeline_rows_are_told_apart_without_ids(spark, monkeypatch):
    """Made-up documents whose ids are null or shared, in a table with columns that a stage might use itself."""
    import corpus_pipeline

    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(5_000)]
    good = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(30)]
    item = " ".join(rng.choices(vocabulary, k=40))
    rows = [(rng.choice([None, 1, 2]), text, "en", "a", "p", "r") for text in good]
    rows += [(1, "too short", "en", "a", "p", "r"), (None, None, None, None, None, None), (2, f"{good[0][:150]} {item}", "en", "a", "p", "r")]
    docs = stored_rows(spark, rows, "doc_id long, text string, lang string, source string, place string, row_0 string")
    kept = corpus_pipeline.keep_good(spark, docs, "").collect()
    assert {r.text for r in kept} == set(good) | {rows[-1][1]} and len(kept) == 31
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: benchmark)
    left = corpus_pipeline.drop_leaked(spark, docs, "")
    assert left.columns == docs.columns and ordered(left.collect()) == ordered(rows[:-1])


def test_pipeline_stages_on_an_empty_table(spark, sf01):
    import corpus_pipeline

    docs = stored_rows(spark, [], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf01), name.replace(" ", "-"))
        assert docs.count() == 0


def test_long_benchmark_items(spark):
    """Unrelated made-up texts agree in some words by chance, and a long item must not add those up."""
    rng = random.Random(12)
    vocabulary, weights = [f"w{i}" for i in range(300)], [1 / (i + 1) for i in range(300)]
    item = rng.choices(vocabulary, weights, k=8_000)
    texts = [rng.choices(vocabulary, weights, k=8_000) for _ in range(3)]
    planted = [x if i % 3 else "other" for i, x in enumerate(item[4_000:4_050])]
    texts += [texts[0][:500] + planted + texts[0][500:900]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.leaked_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()

    def leaks(text):
        for shift in range(-len(item), len(text)):
            low, high = max(shift, 0), min(shift + len(item), len(text))
            same = np.concatenate([[0], np.cumsum([text[i] == item[i - shift] for i in range(low, high)])])
            if len(same) > 70 and (same[70:] - same[:-70]).max() >= 30:
                return True
        return False

    assert [r.doc_id for r in found] == [3] and leaks(texts[3][450:600]) and not leaks(texts[1][:300])


def test_one_row_of_each_group_stays_whole(spark):
    """Made-up documents: repeated rows, copies without an id, and two texts that share an id."""
    import corpus_pipeline

    rng = random.Random(6)
    a, b, c, d = (" ".join(f"{kind}{rng.randint(0, 9999)}" for _ in range(60)) for kind in "abcd")
    found = [(7, a), (7, a), (None, b), (None, b), (5, b), (None, c), (None, c), (3, d), (3, c + " end"), (8, None), (8, None)]
    path = f"{run_folder(spark, 'repeated-documents')}.parquet"
    spark.createDataFrame(found, "doc_id long, text string").write.parquet(path)
    kept = written(corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(path), ""), "kept-documents")
    left = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert ordered(left) == ordered([(7, a), (5, b), (3, c + " end"), (3, d), (8, None), (8, None)])


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    draws = np.random.default_rng(5)
    for size in (0, 1, 146, 3000):
        base = draws.integers(0, 1 << 63, size, dtype=np.uint64)
        new = draws.integers(0, 1 << 63, 20, dtype=np.uint64)
        a, b = similarity_join._sketch(base), similarity_join._sketch(np.concatenate([base[size // 10:], new]))
        apart = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert apart <= size // 10 + 20
        assert not (a ^ similarity_join._sketch(base[::-1])).any()


def test_shingles_of_a_bundle_are_found_piece_by_piece(monkeypatch):
    """A worker's memory follows the texts hashed at once, which must stay below a whole bundle."""
    texts = [" ".join(f"w{i * j % 97}" for j in range(40)) for i in range(30)] + [None, "", "two words"]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    whole = similarity_join._shingles(similarity_join.words(batch.column("text"), lower=True), 5)
    taken = []
    monkeypatch.setattr(similarity_join, "TEXT_BYTES", 1000)
    monkeypatch.setattr(similarity_join, "words", lambda column, **kw: taken.append(len(column)) or words(column, **kw))
    for found, expected in zip(similarity_join._shingles_of(batch, "text", 5), whole, strict=True):
        assert found.tolist() == expected.tolist()
    assert len(taken) > 1 and sum(taken) == len(texts)


def test_passages_of_a_bundle_are_hashed_piece_by_piece(monkeypatch):
    """A worker's memory follows the texts hashed at once, which must stay below a whole bundle."""
    texts = [" ".join(f"w{i * j % 97}" for j in range(40)) for i in range(30)] + [None, "", "two words"]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    whole = repeated_passages._probe(batch, "text", 5)
    sizes, split = [], repeated_passages.words
    monkeypatch.setattr(repeated_passages, "TEXT_BYTES", 500)
    monkeypatch.setattr(repeated_passages, "words", lambda column: sizes.append(column.nbytes) or split(column))
    parts = repeated_passages._probe(batch, "text", 5)
    assert len(sizes) > 5 and max(sizes) < 1_000
    # Each piece has a mark of its own; all other keys and notes are the same.
    shared = np.isin(parts[0], whole[0])
    assert shared.sum() == len(whole[0]) - 1 and (~shared).sum() == len(sizes)
    assert (parts[1][shared] == whole[1][np.isin(whole[0], parts[0])]).all()
