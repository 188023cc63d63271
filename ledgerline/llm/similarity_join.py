"""Link documents whose sets of word shingles overlap by a given Jaccard similarity.

The join indexes few shingles of each set and loses no link:

- Documents with equal sets are one class from the start; only distinct sets are compared.
- Shingles are ordered by how many documents hold them. Two similar sets share one of
  their rarest shingles, so a set is indexed by a short prefix of that order. Shingles
  that no other document holds need no entry, which leaves most documents with none.
- Where a shingle is frequent, one of them says little. The prefix is then extended,
  so that similar sets share several frequent shingles in it; these are dealt into one
  class fewer, so two shared ones fall into the same class, and pairs of one class are
  indexed instead. Classes grow with the set, which keeps the pairs in proportion to it.
- Every candidate pair is verified on the whole sets. In each index entry all sets are
  first compared with one of them; what links becomes one component, and after that
  only sets of different components are compared. Thousands of near copies thus need
  about as many comparisons as there are copies. Sets that resemble a large component
  without joining it are first held against its members by parity sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.components import components
from ledgerline.llm.tables import written
from ledgerline.llm.text import Words, grouped, mix, window_hashes, windows, words

SHINGLE = 5
PERCENT = 80
FREQUENT = 10_000
STAR_ROUNDS = 2
SKETCH_BITS = 1024
# Texts taken at once; hashing and sorting their shingles needs many times their room.
TEXT_BYTES = 4 << 20


def _shingles(text: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and hash of each document's distinct shingles, in document order."""
    starts, hashes = windows(text, size)
    found = [(text.documents()[starts], hashes)]
    for short in range(1, size):
        alone = np.flatnonzero(text.counts == short)
        if len(alone):
            whole = text.hashes[text.first[alone][:, None] + np.arange(short)].ravel()
            found.append((alone, window_hashes(whole, short)[::short]))
    del text, starts
    documents, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    del found
    order, runs = grouped(mix(hashes ^ mix(documents.astype(np.uint64) + np.uint64(1))))
    first = np.sort(order[runs])
    first = first[np.argsort(documents[first], kind="stable")]
    return documents[first], hashes[first]


def _shingles_of(batch: pa.RecordBatch, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As `_shingles`, for the documents of a bundle, a few megabytes at a time."""
    found, rows = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    for part in ck.pieces(iter([batch]), text, TEXT_BYTES):
        documents, hashes = _shingles(words(part.column(text), lower=True), size)
        found.append((documents + rows, hashes))
        rows += part.num_rows
    documents, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return documents, hashes


def _set_keys(documents: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's set size and two hashes of the set that don't depend on its order."""
    sizes = np.bincount(documents, minlength=rows)
    keys = []
    for salt in (0x1F0A2B3C, 0x5D6E7F81):
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
        ends = np.cumsum(sizes)
        keys.append((before[ends] - before[ends - sizes]).view(np.int64))
    return sizes, *keys


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each bit; two sketches differ in no more bits than their sets in tokens."""
    odd = np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _pairs_by_class(tokens: np.ndarray, classes: int, salt: int) -> np.ndarray:
    """One hash for each pair of tokens of the same class."""
    kind = (mix(tokens) % np.uint64(classes)).astype(np.int64)
    order = np.lexsort((tokens, kind))
    tokens, kind = tokens[order], kind[order]
    out, step = [], 1
    while step < len(tokens) and (same := kind[step:] == kind[:-step]).any():
        out.append(mix(mix(tokens[:-step][same] + np.uint64(salt)) ^ tokens[step:][same]))
        step += 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _signatures(tokens: np.ndarray, spread: np.ndarray, size: int, percent: int, frequent: int) -> np.ndarray:
    """Index entries of a set from those of its shingles that other documents hold, rarest first."""
    alone, needed = size - len(tokens), -(-size * percent // 100)
    prefix = size - needed + 1
    rare = tokens[:max(0, prefix - alone)][spread[:max(0, prefix - alone)] <= frequent]
    found = [mix(rare)]
    if len(spread) and spread[:max(0, size - alone)].max() > frequent:
        # A partner's size may lie in the band below or above; both index the band of either.
        for band in range(needed.bit_length(), (size * 100 // percent).bit_length() + 1):
            classes = max(1, (1 << band) // 16)
            reach = max(0, prefix + classes - alone)
            many = tokens[:reach][spread[:reach] > frequent]
            found.append(_pairs_by_class(many, classes, band))
    return np.unique(np.concatenate(found))


def _candidates(docs: DataFrame, text: str, shingle: int, percent: int, frequent: int) -> DataFrame:
    """Sets that share an index entry with another document.

    Columns: key_a, key_b, size, held (shingles that others hold), shingles, sketch, entries.
    """

    def spread_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, hashes = _shingles_of(batch, text, shingle)
        order, runs = grouped(hashes)
        return hashes[order[runs]], np.diff(runs, append=len(order)).astype("<u4")

    def shared(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = ck.totals(keys, counts)
        return total > 1, np.minimum(total, 0xFFFFFFFF).astype("<u4")

    def index(_: int, batch: pa.RecordBatch, keys: np.ndarray, spread: np.ndarray) -> pa.RecordBatch:
        documents, hashes = _shingles_of(batch, text, shingle)
        sizes, key_a, key_b = _set_keys(documents, hashes, batch.num_rows)
        at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
        held = np.flatnonzero(keys[at] == hashes) if len(keys) else np.zeros(0, np.int64)
        known = np.bincount(documents[held], minlength=batch.num_rows)
        # The widest reach of any index entry: a set with more unshared shingles than that has none.
        reach = sizes - -(-sizes * percent // 100) + 1 + np.maximum(1, sizes * 100 // percent // 8)
        _, first = np.unique(np.stack([key_a, key_b]), axis=1, return_index=True)
        once = np.zeros(batch.num_rows, bool)
        once[first] = True
        held = held[(once & (sizes - known < reach))[documents[held]]]
        held = held[np.lexsort((hashes[held], spread[at[held]], documents[held]))]
        ends, starts = np.cumsum(sizes), np.cumsum(sizes) - sizes
        rows = []
        for part in np.split(held, np.flatnonzero(np.diff(documents[held])) + 1) if len(held) else []:
            row = documents[part[0]]
            entries = _signatures(hashes[part], spread[at[part]], int(sizes[row]), percent, frequent)
            if len(entries):
                whole = hashes[starts[row]:ends[row]]
                rows.append((key_a[row], key_b[row], sizes[row], known[row], whole.view(np.int64), _sketch(whole), entries.view(np.int64)))
        kinds = [*[pa.int64()] * 4, *[pa.list_(pa.int64())] * 3]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            ["key_a", "key_b", "size", "held", "shingles", "sketch", "entries"])

    told = ck.answer(ck.ask(docs, text, spread_of), "<u4", shared)
    schema = "key_a long, key_b long, size long, held long, shingles array<long>, sketch array<long>, entries array<long>"
    return ck.tell(docs, text, told, "<u4", schema, index)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets that are similar enough."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).cast("long").alias("both"))
        .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
        .select("a", "b")
    )


def _fits(percent: int) -> Column:
    """Whether two sets can be similar enough: what they share is at most what either shares with any other."""
    common = F.least("size", "size_b", "held", "held_b")
    return common * 100 >= (F.col("size") + F.col("size_b") - common) * percent


def _near(percent: int) -> Column:
    """Whether the sketches differ in few enough bits: similar sets share percent / (100 + percent) of their summed sizes."""
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return apart * (100 + percent) <= (F.col("size") + F.col("size_b")) * (100 - percent)


def _links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough links between sets to connect all that are linked; entries: entry, a, size, held."""
    links, roots = None, None
    for turn in range(STAR_ROUNDS + 1):
        rows = entries.withColumn("root", F.col("a")) if roots is None else (
            entries.join(roots, entries.a == roots.node, "left").select("entry", "a", "size", "held", F.coalesce("root", "a").alias("root")))
        if turn:
            open_entries = rows.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
            rows = written(rows.join(open_entries.select("entry"), "entry"), "open-entries")
        if turn < STAR_ROUNDS:
            lead = rows.groupBy("entry").agg(F.min_by(
                F.struct("a", "size", "held", "root"), F.xxhash64("a", "entry", F.lit(turn))).alias("lead"))
            lead = lead.select("entry", F.col("lead.a").alias("b"), F.col("lead.size").alias("size_b"),
                               F.col("lead.held").alias("held_b"), F.col("lead.root").alias("root_b"))
            pairs = rows.join(lead, "entry").where((F.col("root") != F.col("root_b")) & _fits(percent))
        else:
            # Only sets of different components are left to compare, each pair at its first common entry.
            own = rows.join(rows.groupBy("a").agg(F.sort_array(F.collect_list("entry")).alias("entries")), "a").join(
                sets.select(F.col("set").alias("a"), "sketch"), "a")
            other = own.select(*(F.col(c).alias(f"{c}_b") for c in ("entry", "a", "size", "held", "root", "entries", "sketch"))).withColumn("b", F.col("a_b"))
            first = F.element_at(F.array_sort(F.array_intersect("entries", "entries_b")), 1) == F.col("entry")
            pairs = own.join(other, (F.col("entry") == F.col("entry_b")) & (F.col("a") < F.col("b"))
                             & (F.col("root") != F.col("root_b")) & _fits(percent) & _near(percent) & first)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
        found = _verified(pairs, sets, percent)
        links = written(found if links is None else links.union(found), "similar-sets")
        roots = components(links)
    return roots


def similar_documents(
    docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, frequent: int = FREQUENT,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """For each document its id, n_shingles, and component_id: the smallest id that links lead to.

    Words are lower-cased in A-Z. A document's set holds its distinct runs of `shingle`
    words; one with fewer words has them all as its only member. Two documents are linked
    when their sets share `percent` of their union. Documents that are null, empty or
    without words have an empty set and stand alone. Rows that repeat a document are
    linked with each other; a null id is never a component's id while another is there.
    Other columns are not read.
    """
    docs = docs.select(doc_id, text)
    kind = docs.schema[doc_id].dataType.simpleString()

    def size_and_keys(batches):
        for batch in (piece for _, piece in ck.named_pieces(batches, text)):
            sizes, key_a, key_b = _set_keys(*_shingles_of(batch, text, shingle), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(sizes), pa.array(key_a), pa.array(key_b)], [doc_id, "n_shingles", "key_a", "key_b"])

    members = written(docs.mapInArrow(size_and_keys, f"`{doc_id}` {kind}, n_shingles long, key_a long, key_b long"), "set-members")
    classes = members.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min(doc_id).alias("set"))
    candidates = written(
        _candidates(docs, text, shingle, percent, frequent).dropDuplicates(["key_a", "key_b"]).join(classes, ["key_a", "key_b"])
        .where(F.col("set").isNotNull()).select("set", "size", "held", "shingles", "sketch", "entries"), "candidate-sets")
    entries = candidates.select(F.explode("entries").alias("entry"), F.col("set").alias("a"), "size", "held")
    repeated = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry")
    entries = written(entries.join(repeated, "entry"), "index-entries")
    roots = _links(entries, candidates.select("set", "shingles", "sketch"), percent)
    root_of = classes.join(roots, classes.set == roots.node, "left").select("key_a", "key_b", F.coalesce("root", "set").alias("root"))
    return members.join(root_of, ["key_a", "key_b"], "left").select(
        doc_id, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col(doc_id)).alias("component_id"))
