"""Tell the language of texts with a bidirectional gated recurrent network over their bytes.

The network reads spans of a text in both directions, gives every byte a probability for
each language, and a document's probabilities are the means over all its bytes. It is
trained by backpropagation through time on a bounded sample of labelled documents. Spans
of many documents advance together, so each step is an operation on whole matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.text import flat_bytes

UNKNOWN = "und"
HIDDEN = 8
SPAN = 128
BATCH = 1024

# What the network learns from: so many documents of each language, chosen by a hash, and of each so many spans.
SAMPLE_DOCUMENTS = 400
SAMPLE_SPANS = 8
TRAINING_SPAN = 48
TRAINING_BATCH = 128
TRAINING_STEPS = 400
LEARNING_RATE = 0.01


class Direction:
    """One gated recurrent layer: update gate z, reset gate r, and candidate n, side by side in each matrix."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.parameters = {
            "input": rng.normal(0, 0.3, (256, 3 * HIDDEN)), "bias": np.zeros(3 * HIDDEN),
            "state": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)),
        }

    def forward(self, data: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte of spans that lie in columns, and what the way back needs."""
        inputs, inner = self.parameters["input"] + self.parameters["bias"], self.parameters["state"]
        state = np.zeros((data.shape[1], HIDDEN))
        states, trace = np.empty((*data.shape, HIDDEN)), []
        for t, column in enumerate(data):
            given, kept = inputs[column], state @ inner
            gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])))
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(given[:, 2 * HIDDEN:] + r * kept[:, 2 * HIDDEN:])
            trace.append((state, z, r, n, kept[:, 2 * HIDDEN:]))
            state = n + z * (state - n)
            states[t] = state
        return states, trace

    def backward(self, data: np.ndarray, trace: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters, from those of the states."""
        inner = self.parameters["state"]
        gradients = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        later = np.zeros_like(errors[0])
        for t in range(len(data) - 1, -1, -1):
            state, z, r, n, kept = trace[t]
            error = errors[t] + later
            of_n = error * (1 - z) * (1 - n * n)
            of_z, of_r = error * (state - n) * z * (1 - z), of_n * kept * r * (1 - r)
            given, inward = np.concatenate([of_z, of_r, of_n], 1), np.concatenate([of_z, of_r, of_n * r], 1)
            np.add.at(gradients["input"], data[t], given)
            gradients["bias"] += given.sum(0)
            gradients["state"] += state.T @ inward
            later = error * z + inward @ inner.T
        return gradients


class Network:
    """Both directions and the layer that turns their states into language scores."""

    def __init__(self, languages: int, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.output = {"weights": rng.normal(0, 0.3, (2 * HIDDEN, languages)), "offset": np.zeros(languages)}

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[list[dict], float]:
        """Gradients for spans in columns with a label each, and the mean loss over their bytes."""
        ahead, one = self.ahead.forward(data)
        back, two = self.back.forward(data[::-1])
        states = np.concatenate([ahead, back[::-1]], 2)
        logits = states @ self.output["weights"] + self.output["offset"]
        logits -= logits.max(2, keepdims=True)
        chance = np.exp(logits)
        chance /= chance.sum(2, keepdims=True)
        own = np.arange(len(labels))
        loss = -np.log(chance[:, own, labels] + 1e-12).mean()
        chance[:, own, labels] -= 1
        chance /= data.size
        errors = chance @ self.output["weights"].T
        output = {"weights": np.einsum("tbh,tbl->hl", states, chance), "offset": chance.sum((0, 1))}
        return [self.ahead.backward(data, one, errors[:, :, :HIDDEN]),
                self.back.backward(data[::-1], two, errors[::-1, :, HIDDEN:]), output], float(loss)

    def train(self, spans: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 11) -> None:
        """Adam over random batches, each language as likely as any other."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == k) for k in np.unique(labels)]
        layers = [self.ahead.parameters, self.back.parameters, self.output]
        first = [{n: np.zeros_like(v) for n, v in layer.items()} for layer in layers]
        second = [{n: np.zeros_like(v) for n, v in layer.items()} for layer in layers]
        for step in range(1, steps + 1):
            chosen = np.array([rng.choice(groups[i]) for i in rng.integers(len(groups), size=TRAINING_BATCH)])
            found, _ = self.gradients(spans[chosen].T, labels[chosen])
            rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            for layer, m, v, gradient in zip(layers, first, second, found, strict=True):
                for name, value in gradient.items():
                    m[name] += 0.1 * (value - m[name])
                    v[name] += 0.001 * (value ** 2 - v[name])
                    layer[name] -= rate * m[name] / (1 - 0.9 ** step) / (np.sqrt(v[name] / (1 - 0.999 ** step)) + 1e-8)

    def _states(self, layer: Direction, data: np.ndarray, inside: np.ndarray | None) -> np.ndarray:
        """As `forward`, in single precision, with a row for each unit; gates come from tanh, whose scale is in the weights."""
        scale = np.repeat(np.float32([0.5, 0.5, 1]), HIDDEN)
        inputs = ((layer.parameters["input"] + layer.parameters["bias"]) * scale).astype(np.float32)
        inner = np.ascontiguousarray((layer.parameters["state"] * scale).T, np.float32)
        state, states = np.zeros((HIDDEN, data.shape[1]), np.float32), np.empty((len(data), HIDDEN, data.shape[1]), np.float32)
        for t, column in enumerate(data):
            given, kept = np.ascontiguousarray(inputs.take(column, 0).T), inner @ state
            gates = kept[:2 * HIDDEN]
            gates += given[:2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= np.float32(0.5)
            n = kept[2 * HIDDEN:]
            n *= gates[HIDDEN:]
            n += given[2 * HIDDEN:]
            np.tanh(n, out=n)
            state = np.subtract(state, n, out=states[t])
            state *= gates[:HIDDEN]
            state += n
            if inside is not None:
                state *= inside[t]
        return states

    def span_chances(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The sum of each span's language probabilities over its bytes; spans lie in columns, short ones padded."""
        weights = np.ascontiguousarray(self.output["weights"].T, np.float32)
        inside = np.arange(len(data))[:, None] < lengths if lengths.min() < len(data) else None
        chances = weights[:, :HIDDEN] @ self._states(self.ahead, data, inside)
        # The way back stays in its first state until the text's last byte.
        chances += (weights[:, HIDDEN:] @ self._states(self.back, data[::-1], None if inside is None else inside[::-1]))[::-1]
        chances += self.output["offset"].astype(np.float32)[:, None]
        np.exp(np.clip(chances, -30, 30, out=chances), out=chances)
        chances /= chances.sum(1, keepdims=True)
        if inside is not None:
            chances *= inside[:, None]
        return chances.sum(0).T

    def document_chances(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean language probabilities over all bytes of each document."""
        sizes = np.diff(bounds)
        spans = -(-sizes // SPAN)
        of = np.repeat(np.arange(len(sizes)), spans)
        starts = bounds[of] + SPAN * (np.arange(len(of)) - np.repeat(np.cumsum(spans) - spans, spans))
        lengths = np.minimum(SPAN, bounds[of + 1] - starts)
        total = np.zeros((len(sizes), len(self.output["offset"])))
        padded = np.concatenate([data, np.zeros(SPAN, np.uint8)])
        order = np.argsort(lengths, kind="stable")
        for part in np.array_split(order, max(1, -(-len(order) // BATCH))):
            if len(part):
                longest = lengths[part].max()
                columns = padded[starts[part] + np.arange(longest)[:, None]]
                np.add.at(total, of[part], self.span_chances(columns, lengths[part]))
        return total / np.maximum(sizes, 1)[:, None]


def _sample(docs: DataFrame, doc_id: str, text: str, lang: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Spans of bytes, their labels, and the languages that the labels count."""
    usable = docs.where(F.col(lang).isNotNull() & (F.octet_length(text) > 0))
    ranked = usable.select(doc_id, lang, F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)).alias("place"))
    chosen = ranked.where(F.col("place") <= SAMPLE_DOCUMENTS).select(doc_id).distinct()
    rows = usable.join(F.broadcast(chosen), doc_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_bytes(batch.column(text))
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                starts = np.linspace(low, max(low, high - TRAINING_SPAN), SAMPLE_SPANS).astype(np.int64)
                spans = [np.resize(data[a:min(high, a + TRAINING_SPAN)], TRAINING_SPAN).tobytes() for a in np.unique(starts)]
                yield pa.RecordBatch.from_arrays([pa.array(spans, pa.binary()), batch.column(lang).take(pa.array([i] * len(spans)))], ["span", "lang"])

    found = sorted(rows.select(text, lang).mapInArrow(cut, "span binary, lang string").collect())
    languages = sorted({row.lang for row in found})
    number = {language: i for i, language in enumerate(languages)}
    spans = np.frombuffer(b"".join(bytes(row.span) for row in found), np.uint8).reshape(-1, TRAINING_SPAN)
    return spans, np.array([number[row.lang] for row in found], np.int64), languages


def identify_languages(
    docs: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
) -> DataFrame:
    """For each document its id, held_out, lang_pred and score, the mean probability of that language.

    The network learns from documents that have a language and aren't held out (a boolean
    column; null: false), and sees nothing but text when it predicts. Texts that are null or
    have no letter are UNKNOWN with score 0, as is everything where there was nothing to
    learn from. Each row stands for itself; other columns are not read.
    """
    docs = docs.select(doc_id, text, lang, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spans, labels, languages = _sample(docs.where("not held_out").select(doc_id, text, lang), doc_id, text, lang)
    network = Network(max(1, len(languages)))
    if len(languages) > 1:
        network.train(spans, labels)
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages or [UNKNOWN], object)
        for _, batch in ck.named_pieces(batches, text):
            chances = sent.value.document_chances(*flat_bytes(batch.column(text)))
            best = chances.argmax(1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(languages)
            yield pa.RecordBatch.from_arrays([
                batch.column(doc_id), batch.column("held_out"), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                pa.array(np.where(lettered, np.clip(chances.max(1), 0, 1), 0.0)),
            ], ["doc_id", "held_out", "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text, "held_out", lettered).mapInArrow(predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
