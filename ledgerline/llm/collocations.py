"""Find the phrases of a corpus whose words occur together far more often than apart.

A phrase can only be frequent if each shorter phrase inside it is. Length by length, hashes
of phrases whose parts passed are summed over the corpus; the sums that reach the minimum
mark bits of a map of fixed size, which tells the next scan where candidates lie. A bit that
two phrases share only lets one more candidate through. Each sum also keeps the lowest of the
16-bit marks that documents get from their content; a second map of phrases with these marks
has a candidate's words read from the documents with that mark alone, not wherever it occurs.

The candidates are then counted in one more scan, however many there are. The most frequent
ones, `PHRASES` at most, form a trie that is broadcast; every task moves its text positions
through it word by word, counts the states reached and adds up its counts, so that a phrase
costs one row a task however often it occurs. All others are rare: they and single words leave
a row for each few megabytes of text that hold them, and Spark adds those up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus_keys import pieces
from ledgerline.llm.double_array import Trie, build_trie
from ledgerline.llm.tables import send_small_batches, written
from ledgerline.llm.text import Words, flat_bytes, grouped, member, mix, span_hashes, window_hashes, words

NO_LANGUAGE = "und"
PHRASES = 400_000
SLOTS = 1 << 26
MARK_BITS = 16
MARK_SHIFT = 10
BLOCK = 1 << 15
# Texts taken at once; hashes and Python strings need many times their room.
TEXT_BYTES = 4 << 20

# What parts words, and what phrases never cross.
STOPS = np.zeros(256, bool)
STOPS[10:14] = True
STOPS[list(b".,;:!?")] = True
GAPS = STOPS.copy()
GAPS[[9, 32]] = True


@dataclass
class Lines:
    """The words of a batch with hashes that differ by language, and whether each is joined to the next one."""

    text: Words
    keys: np.ndarray
    joined: np.ndarray
    languages: list[str]
    language: np.ndarray

    def marks(self) -> np.ndarray:
        """For each word a number that its document's content gives."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.keys, dtype=np.uint64)])[self.text.first]
        return np.repeat(mix(np.diff(sums)) >> np.uint64(64 - MARK_BITS), self.text.counts)


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the map has the bits of the hashes."""
    slots = keys & np.uint64(SLOTS - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def read_lines(batch: pa.RecordBatch) -> Lines:
    """Split the column `text`, lower-casing A-Z; words of different `lang` are different words."""
    text = words(batch.column("text"), lower=True, gaps=GAPS)
    coded = batch.column("lang").cast(pa.string()).fill_null(NO_LANGUAGE).dictionary_encode()
    data, bounds = flat_bytes(coded.dictionary)
    # Scrambled once more, as a language's name may itself be a word.
    salt = mix(span_hashes(data, bounds[:-1], bounds[1:]))
    document = text.documents()
    language = coded.indices.to_numpy(zero_copy_only=False)[document]
    stop = np.searchsorted(np.flatnonzero(STOPS[text.data]), text.starts)
    joined = np.zeros(len(document), bool)
    joined[:-1] = (stop[1:] == stop[:-1]) & (document[1:] == document[:-1])
    return Lines(text, mix(text.hashes + salt[language]), joined, coded.dictionary.to_pylist(), language)


def marked(lines: Lines, maps: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Where phrases of 2, 3 and more words start that may be frequent, and their hashes.

    There is one more length than maps; its phrases are those whose parts all passed.
    """
    out, whole = [], np.ones(len(lines.keys), bool)
    for size in range(2, len(maps) + 3):
        fits = np.zeros(len(whole), bool)
        fits[:-1] = whole[:-1] & whole[1:] & lines.joined[:-1]
        at = np.flatnonzero(fits)
        keys = window_hashes(lines.keys, size)[at] if len(at) else np.zeros(0, np.uint64)
        if size - 2 < len(maps):
            kept = has_bit(maps[size - 2], keys)
            at, keys = at[kept], keys[kept]
            whole = np.zeros(len(whole), bool)
            whole[at] = True
        out.append((at, keys))
    return out


def _rows(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _signed(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64)


def bit_map(hashes: DataFrame, key: Column) -> np.ndarray:
    """A map of SLOTS bits with those of the hashes set."""
    slot = key.bitwiseAND(SLOTS - 1) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(SLOTS // BLOCK, f"V{BLOCK // 8}")
    for row in blocks.toLocalIterator():
        out[row.block - 1] = bytes(row.bits)
    return out.view(np.uint8)


def frequent_maps(docs: DataFrame, maps: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Two bit maps of the phrases, one word longer than the last map's, that occur `least` times, and their counts (key, n).

    One map has their hashes, the other their hashes combined with the mark of one of their documents.
    """
    known = docs.sparkSession.sparkContext.broadcast(maps)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            lines = read_lines(batch)
            at, keys = marked(lines, known.value)[-1]
            if len(at):
                order, runs = grouped(keys)
                mark = np.minimum.reduceat(lines.marks()[at[order]], runs)
                yield _rows(["key", "n", "mark"], _signed(keys[order[runs]]), np.diff(runs, append=len(order)), _signed(mark))

    sums = docs.mapInArrow(hashes, "key long, n long, mark long").groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
    frequent = written(sums.where(F.col("n") >= least).select("key", "mark", "n"), "frequent-phrases")
    known.destroy()
    return bit_map(frequent, F.col("key")), bit_map(frequent, F.col("key").bitwiseXOR(F.shiftleft("mark", MARK_SHIFT))), frequent.select("key", "n")


def most_frequent(counts: DataFrame) -> DataFrame:
    """The keys of the most frequent phrases, PHRASES at most; phrases whose counts have as many binary digits stay together."""
    digits = F.length(F.bin("n"))
    total, least = 0, None
    for row in counts.groupBy(digits.alias("digits")).agg(F.count("*").alias("phrases")).orderBy(F.desc("digits")).collect():
        total += row.phrases
        if total > PHRASES:
            break
        least = row.digits
    return counts.where(digits >= F.lit(least)).select("key")


def candidates(docs: DataFrame, maps: list[np.ndarray], sources: list[np.ndarray]) -> DataFrame:
    """Every phrase that the maps let pass, and every word of one, once: key, lang, phrase.

    `sources` are the maps of phrases with document marks, which say where to read them.
    """
    known = docs.sparkSession.sparkContext.broadcast((maps, sources))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            lines = read_lines(batch)
            marks, found = lines.marks() << np.uint64(MARK_SHIFT), []
            for (at, keys), source in zip(marked(lines, known.value[0]), known.value[1], strict=False):
                here = has_bit(source, keys ^ marks[at])
                found.append((at[here], keys[here]))
            alone = np.unique(np.concatenate([at + i for size, (at, _) in enumerate(found, 2) for i in range(size)]))
            raw, starts, ends = lines.text.data.tobytes(), lines.text.starts, lines.text.ends
            for size, (at, keys) in enumerate([(alone, lines.keys[alone]), *found], 1):
                order, runs = grouped(keys)
                first = at[order[runs]]
                phrases = [b" ".join(raw[a:b].split()).decode() for a, b in zip(starts[first], ends[first + size - 1], strict=True)]
                languages = np.array(lines.languages, object)[lines.language[first]]
                yield _rows(["key", "lang", "phrase"], _signed(keys[order[runs]]), pa.array(languages, pa.string()), pa.array(phrases, pa.string()))

    found = docs.mapInArrow(spell, "key long, lang string, phrase string")
    out = written(found.groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase")), "phrase-candidates")
    known.destroy()
    return out


def phrase_trie(phrases: DataFrame) -> tuple[Trie, np.ndarray, np.ndarray] | None:
    """A trie of the phrases, built in a task, with its words' hashes and its phrases' keys; None without phrases."""

    def build(rows: pa.Table) -> pa.Table:
        batch = rows.select(["key", "lang", "phrase"]).combine_chunks().to_batches()[0]
        batch = batch.rename_columns(["key", "lang", "text"])
        lines = read_lines(batch)
        alphabet, symbols = np.unique(lines.keys, return_inverse=True)
        sequences = np.full((batch.num_rows, lines.text.counts.max()), -1)
        document = lines.text.documents()
        sequences[document, np.arange(len(document)) - lines.text.first[document]] = symbols
        trie = build_trie(sequences, len(alphabet))
        arrays = (trie.base, trie.check, trie.accept, alphabet, batch.column("key").to_numpy())
        return pa.table({"digits": pa.array([trie.digits], pa.int32()), "arrays": pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary()))})

    built = phrases.withColumn("part", F.lit(0)).groupBy("part").applyInArrow(build, "digits int, arrays array<binary>")
    row = written(built, "phrase-trie").toArrow()
    if not row.num_rows:
        return None
    arrays = [x.as_buffer() for x in row.column("arrays")[0]]
    trie = Trie(*(np.frombuffer(a, np.int32) for a in arrays[:3]), row.column("digits")[0].as_py())
    return trie, np.frombuffer(arrays[3], np.uint64), np.frombuffer(arrays[4], np.int64)


def trie_counts(lines: Lines, trie: Trie, alphabet: np.ndarray, phrases: int) -> np.ndarray:
    """How often each of the trie's phrases occurs."""
    seen = np.zeros(phrases, np.int64)
    symbols = np.minimum(np.searchsorted(alphabet, lines.keys), len(alphabet) - 1)
    at = np.flatnonzero(alphabet[symbols] == lines.keys)
    inside = np.zeros(len(symbols), bool)
    inside[at] = True
    states = np.zeros(len(at), np.int32)
    while len(at):
        alive, states = trie.step(states, symbols[at])
        at = at[alive]
        reached = trie.accept[states]
        seen += np.bincount(reached[reached >= 0], minlength=phrases)
        more = lines.joined[at]
        at, states = at[more] + 1, states[more]
        more = inside[at]
        at, states = at[more], states[more]
    return seen


def count_phrases(docs: DataFrame, maps: list[np.ndarray], common: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """How often each word and each phrase that the maps let pass occurs (key, n), and each language's words (lang, n).

    Those in `common` are counted with a trie. What occurs less than `least` times is left out.
    """
    known = docs.sparkSession.sparkContext.broadcast((maps, phrase_trie(common)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps, built = known.value
        trie, alphabet, keys = built or (None, None, np.zeros(0, np.int64))
        in_trie, seen = np.sort(keys.view(np.uint64)), np.zeros(len(keys), np.int64)
        for batch in pieces(batches, "text", TEXT_BYTES):
            lines = read_lines(batch)
            yield _rows(["key", "lang", "n"], pa.nulls(len(lines.languages), pa.int64()), pa.array(lines.languages, pa.string()),
                        np.bincount(lines.language, minlength=len(lines.languages)))
            if trie:
                seen += trie_counts(lines, trie, alphabet, len(keys))
            for found in (lines.keys, *(found for _, found in marked(lines, maps)[:len(maps)])):
                others = found[~member(found, in_trie)]
                order, runs = grouped(others)
                yield _rows(["key", "lang", "n"], _signed(others[order[runs]]), pa.nulls(len(runs), pa.string()), np.diff(runs, append=len(order)))
        there = np.flatnonzero(seen)
        yield _rows(["key", "lang", "n"], keys[there], pa.nulls(len(there), pa.string()), seen[there])

    sums = docs.mapInArrow(count, "key long, lang string, n long").groupBy("key", "lang").agg(F.sum("n").alias("n"))
    counted = written(sums.where(F.col("key").isNull() | (F.col("n") >= least)), "phrase-counts")
    known.destroy()
    return counted.where("key is not null").select("key", "n"), counted.where("key is null").select("lang", "n")


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
) -> DataFrame:
    """The `top` phrases of each language by how much more often their words stand together than apart.

    Texts are lower-cased (A-Z) and cut at . , ; : ! ? and line ends; phrases are 2 to
    `longest` words in a row within such a piece that occur `least` times or more. Returns
    lang, rank, phrase, a (its count), l and r (the counts of its two sides at the weakest
    cut), n (all words of the language) and score: floor(1,000,000 a a / (l r)). A phrase goes
    if a longer one holds it and has `covered` percent of its count or more. Equal scores are
    ranked by a, then by the phrase's bytes.

    Null and empty texts add nothing, texts of any length are read whole, repeated rows count
    each time, a null language is `und`, and other columns are ignored. An empty table, or one
    without frequent phrases, gives an empty result.
    """
    send_small_batches(docs.sparkSession)
    docs = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    maps: list[np.ndarray] = []
    sources: list[np.ndarray] = []
    frequent: list[DataFrame] = []
    for _ in range(2, longest + 1):
        for kept, found in zip((maps, sources, frequent), frequent_maps(docs, maps, least), strict=True):
            kept.append(found)
    spelled = candidates(docs, maps, sources)
    common = spelled.join(most_frequent(reduce(DataFrame.unionByName, frequent)), "key", "left_semi")
    counts, totals = count_phrases(docs, maps, common, least)
    counted = written(spelled.join(counts, "key").where(F.col("n") >= least).select("lang", "phrase", "n"), "phrases")

    parts = F.split("phrase", " ")
    phrases = counted.withColumn("parts", parts).where(F.size("parts") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("parts") - 1))
    side = {"left": F.slice("parts", F.lit(1), F.col("k")), "right": F.slice("parts", F.col("k") + 1, F.size("parts") - F.col("k"))}
    cuts = phrases.withColumn("k", cut).withColumns({c: F.array_join(x, " ") for c, x in side.items()})
    for column, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(column), F.col("n").alias(count)), ["lang", column])
    product = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    square = F.lit(1_000_000).cast("decimal(7,0)") * F.col("n").cast("decimal(15,0)") * F.col("n").cast("decimal(15,0)")
    cuts = cuts.withColumns({"product": product, "square": square}).withColumn("score", F.expr("square div product"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", F.col("n").alias("a"))).alias("cut"))

    # Every shorter run of words inside a phrase: where it starts and how long it is.
    longer = phrases.where(F.size("parts") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("parts") - 1)))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("size") + 1)))
    inner = longer.select("lang", F.array_join(F.slice("parts", F.col("at"), F.col("size")), " ").alias("phrase"), "n")
    holders = inner.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    free = weakest.join(holders, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < covered * F.col("cut.a"))).select("lang", "phrase", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
