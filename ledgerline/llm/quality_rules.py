"""Reject documents whose statistics lie far from what is usual for their language and source.

Fixed rules go first: texts that are very short or repeat themselves fail. The others are
judged by a robust estimate of where most documents of their group lie. The minimum
covariance determinant (MCD) takes the half of the documents with the tightest covariance
as the usual ones; a document is an outlier when its Mahalanobis distance from them is
beyond a quantile of the chi-squared distribution.

The estimate starts from two centres, the medians and the means, and improves each by
concentration steps: measure all distances, keep the nearest half, estimate again. A
step is one aggregation: documents are summed up by ranges of distance, so a source that
holds a third of the corpus needs no more memory than any other. Groups of few documents
are judged by all documents of their language, and if these are few too, by the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.tables import written
from ledgerline.llm.text import Words, grouped, mix, span_hashes, windows, words

LEAST_WORDS = 10
REPEATED_PERCENT = 20
GROUP_ROWS = 100
STEPS = 4
# A normal deviate for the cut: about one usual document in a billion lies beyond.
CUT = 6.0
# A statistic of n words counts for n / (n + SHORT) of its squared distance, as short texts vary more.
SHORT = 30
# Texts are measured in pieces of so many bytes (a longer text by itself), which bounds a worker's memory.
PIECE_BYTES = 4 << 20
# The least standard deviation of a transformed statistic; most texts hold no symbols at all.
LEAST_SPREAD = 0.02

# Repeated runs and lines are left to the fixed rules: one quoted sentence is common in good texts.
STATISTICS = ("word_length", "symbols", "capitals", "punctuation", "doubled_words")
_SIZE = len(STATISTICS)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i + 1)]

_SYMBOL, _CAPITAL, _MARK = (np.zeros(256, bool) for _ in range(3))
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_MARK[33:127] = True
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


def _again(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions grouped by key and document, and how many share each position's group."""
    order, runs = grouped(mix(keys ^ mix(documents.astype(np.uint64) + np.uint64(1))))
    sizes = np.diff(runs, append=len(order))
    return order, np.repeat(sizes, sizes)


def _repeated_lines(text: Words, rows: int) -> np.ndarray:
    breaks = np.flatnonzero(text.data == 10)
    starts = np.unique(np.concatenate([text.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(text.data)]
    ends = np.minimum(np.append(starts[1:], len(text.data)), len(text.data))
    ends = ends - ((text.data[ends - 1] == 10) if len(ends) else 0)
    filled = np.searchsorted(text.starts, starts) < np.searchsorted(text.starts, ends)
    starts, ends = starts[filled], ends[filled]
    documents = np.searchsorted(text.bounds, starts, "right") - 1
    order, runs = grouped(mix(span_hashes(text.data, starts, ends) ^ mix(documents.astype(np.uint64) + np.uint64(1))))
    copies = np.diff(runs, append=len(order)) - 1
    return np.bincount(documents[order[runs]], copies, rows).astype(np.int64)


def _repeated_words(text: Words, size: int = 5) -> np.ndarray:
    """Which words lie in a run of `size` words that the document has twice."""
    starts, hashes = windows(text, size)
    order, sizes = _again(hashes, text.documents()[starts])
    change = np.zeros(len(text.hashes) + 1, np.int64)
    np.add.at(change, starts[order[sizes > 1]], 1)
    np.add.at(change, starts[order[sizes > 1]] + size, -1)
    return np.cumsum(change[:-1]) > 0


def document_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` and counts for each document.

    n_words; word_chars, the characters in them; n_symbols, those of #*$%&|<>; n_dup_lines,
    lines with a word that equal an earlier one; n_repeat_words, words in runs of five that
    occur twice; n_capitals (A-Z), n_marks (ASCII punctuation) and n_doubled, words that equal
    the one before. Null counts as empty.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_doubled"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ck.pieces(batches, text, PIECE_BYTES):
            own = words(batch.column(text))

            def by_document(chosen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(chosen)])[bounds])

            inside = np.zeros(len(own.data) + 1, np.int8)
            inside[own.starts] += 1
            inside[own.ends] -= 1
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            doubled = np.zeros(len(own.hashes), bool)
            doubled[1:] = own.hashes[1:] == own.hashes[:-1]
            doubled[own.first[:-1][own.counts > 0]] = False
            found = [
                own.counts, by_document(inside & (own.data & 0xC0 != 0x80), own.bounds), by_document(_SYMBOL[own.data], own.bounds),
                _repeated_lines(own, batch.num_rows), by_document(_repeated_words(own), own.first),
                by_document(_CAPITAL[own.data], own.bounds), by_document(_MARK[own.data], own.bounds),
                by_document(doubled, own.first),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *(pa.array(x, pa.int64()) for x in found)], [*keep, *counts])

    columns = list(dict.fromkeys([*keep, text]))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{c} long" for c in counts)])
    return docs.select(*columns).mapInArrow(measure, schema)


def _transformed() -> list[Column]:
    """The statistics as square roots of rates, which makes the spread of a rate depend little on its size."""
    def rate(count: str, of: str) -> Column:
        return F.sqrt(F.col(count) / F.greatest(of, F.lit(1)))

    return [
        rate("word_chars", "n_words") / 2, rate("n_symbols", "n_words") / 2, rate("n_capitals", "word_chars"),
        rate("n_marks", "word_chars"), rate("n_doubled", "n_words") / 2,
    ]


def _quantile(deviate: float) -> float:
    """The chi-squared quantile at a normal deviate, by the Wilson-Hilferty formula."""
    step = 2 / (9 * _SIZE)
    return _SIZE * (1 - step + deviate * step ** 0.5) ** 3


def _grouped_rows(rows: DataFrame, lang: str, source: str, least: int) -> DataFrame:
    """Adds `part`, the group whose estimate judges a document, and `parts`, all groups whose estimates it enters.

    `part` is null if even the whole corpus is too few.
    """
    named = {"ignoreNullFields": "false"}
    own, language, everything = F.to_json(F.struct(lang, source), named), F.to_json(F.struct(lang), named), F.lit("{}")
    counts = rows.where("not base_failed").groupBy(lang, source).agg(F.count("*").alias("n"))
    counts = counts.select(own.alias("own"), language.alias("language"), (F.col("n") < least).alias("few"), "n")
    languages = counts.groupBy("language").agg(F.sum("n").alias("spoken"), F.max("few").alias("asked"))
    corpus = languages.agg(F.sum("spoken").alias("total"), F.max(F.col("asked") & (F.col("spoken") < least)).alias("asked_all"))
    alone, by_language, by_all = ~F.col("few"), F.col("spoken") >= least, F.col("total") >= least
    parts = counts.join(languages, "language").crossJoin(F.broadcast(corpus)).select(
        "own", F.when(alone, F.col("own")).when(by_language, F.col("language")).when(by_all, everything).alias("part"),
        F.array_compact(F.array(
            F.when(alone, F.col("own")), F.when(F.col("asked") & by_language, F.col("language")),
            F.when(F.col("asked_all") & by_all, everything))).alias("parts"))
    return rows.withColumn("own", own).join(parts, "own", "left").drop("own")


def _distance(centre: str, precision: str) -> Column:
    """The squared Mahalanobis distance of the vector x, from a centre and the lower half of the inverse covariance."""
    away = [F.col("x")[i] - F.col(centre)[i] for i in range(_SIZE)]
    return sum(((1 if i == j else 2) * F.col(precision)[k] * away[i] * away[j] for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _estimate(count: float, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Centre, lower half of the inverse covariance and log determinant."""
    centre = sums / count
    covariance = np.zeros((_SIZE, _SIZE))
    for k, (i, j) in enumerate(_PAIRS):
        covariance[i, j] = covariance[j, i] = products[k] / count - centre[i] * centre[j]
    covariance += np.eye(_SIZE) * LEAST_SPREAD ** 2
    inverse = np.linalg.inv(covariance)
    return centre, np.array([inverse[i, j] for i, j in _PAIRS]), float(np.linalg.slogdet(covariance)[1])


_FIT = "part string, start string, centre array<double>, precision array<double>, determinant double, scale double"


def _concentrate(ranges: pd.DataFrame) -> pd.DataFrame:
    """The estimate from the nearest half of a group, given sums over ranges of distance."""
    ranges = ranges.sort_values("span")
    reached = ranges["n"].cumsum().to_numpy()
    half = int(np.searchsorted(reached, (reached[-1] + _SIZE + 1) / 2)) + 1
    near = ranges.iloc[:half]
    centre, precision, determinant = _estimate(near["n"].sum(), np.sum(near["sums"].tolist(), 0), np.sum(near["products"].tolist(), 0))
    # The distance that half of the documents reach shows how much too tight the estimate before was.
    middle = 2.0 ** (ranges["span"].iloc[min(half, len(ranges)) - 1] / 8)
    return pd.DataFrame([{
        "part": ranges["part"].iloc[0], "start": ranges["start"].iloc[0], "centre": centre, "precision": precision,
        "determinant": determinant, "scale": max(1.0, middle / _quantile(0.0))}])


def _sums() -> list[Column]:
    return [
        F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(_SIZE))).alias("sums"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in _PAIRS)).alias("products"),
    ]


def _fitted(rows: DataFrame) -> DataFrame:
    """The estimate of the smallest determinant for each group; rows: part, x."""
    spans = F.array(*(F.percentile_approx(F.col("x")[i], F.lit(0.5)) for i in range(_SIZE)))
    means = rows.groupBy("part").agg(*_sums()).select("part", F.lit("mean").alias("start"), F.lit(0).alias("span"), "n", "sums", "products")
    fits = means.groupBy("part", "start").applyInPandas(_concentrate, _FIT)
    medians = rows.groupBy("part").agg(spans.alias("centre")).select(
        "part", F.lit("median").alias("start"), "centre",
        F.array(*(F.lit(100.0 if i == j else 0.0) for i, j in _PAIRS)).alias("precision"), F.lit(0.0).alias("determinant"), F.lit(1.0).alias("scale"))
    fits = written(fits.union(medians), "quality-fit")
    for _ in range(STEPS):
        span = F.floor(8 * F.log2(F.greatest(_distance("centre", "precision"), F.lit(1e-6)))).alias("span")
        near = rows.join(fits, "part").select("part", "start", span, "x").groupBy("part", "start", "span").agg(*_sums())
        fits = written(near.groupBy("part", "start").applyInPandas(_concentrate, _FIT), "quality-fit")
    best = fits.groupBy("part").agg(F.min_by(F.struct("centre", "precision", "scale"), F.struct("determinant", "start")).alias("fit"))
    return best.select("part", "fit.*")


def judge_documents(
    docs: DataFrame, cut: float = CUT, group_rows: int = GROUP_ROWS,
    doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
) -> DataFrame:
    """For each document its statistics, base_failed, kept, and distance, the squared distance that decided.

    base_failed: fewer than LEAST_WORDS words, or over REPEATED_PERCENT of them in repeated runs;
    null and empty texts fail. The others are kept unless they are outliers of their language and
    source, where null is a value of its own. Where fewer than `group_rows` documents can be
    compared, all are kept and distance is null. Each row stands for itself.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    renamed = docs.select(*(F.col(c).alias(n) for c, n in ((doc_id, "doc_id"), (text, "text"), (lang, "lang"), (source, "source"))))
    rows = document_statistics(renamed, ["doc_id", "lang", "source"]).withColumn("base_failed", failed)
    rows = written(rows.withColumn("x", F.array(*_transformed())), "document-statistics")
    rows = _grouped_rows(rows, "lang", "source", group_rows)
    fits = _fitted(rows.where("not base_failed").select(F.explode("parts").alias("part"), "x"))
    weight = F.col("n_words") / (F.col("n_words") + SHORT)
    distance = F.when(~F.col("base_failed"), weight * _distance("centre", "precision") / F.col("scale"))
    return rows.join(fits, "part", "left").withColumn("distance", distance).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= _quantile(cut), F.lit(True))).alias("kept"), "distance")
