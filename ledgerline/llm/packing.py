"""Pack tokenized documents into training sequences of a fixed length.

Harmonic packing: a text of length l belongs to class k when k of them fit into a
sequence but k + 1 don't, so l lies between capacity / (k + 1) and capacity / k. Every
sequence of class k gets exactly k texts. What room is left is filled by the head of
the class's next text, whose rest moves on to the class of its new length. Classes are
filled from long texts to short ones, so each text is seen a few times at most, and
nothing depends on other workers. What no class could complete is laid end to end, so
each worker pads one sequence for every few megabytes of text.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.word_encoder import word_encoder

CAPACITY = 4096
LAST_CLASS = 64


def harmonic_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (text, start, length) that cover every text once."""
    done, waiting = [], defaultdict(deque)

    def put(text: int, start: int, length: int) -> None:
        waiting[min(capacity // length, LAST_CLASS)].append((text, start, length))

    for text, length in enumerate(lengths.tolist()):
        whole = length // capacity * capacity
        done += [[(text, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            put(text, whole, length - whole)
    rest = []
    for k in range(1, LAST_CLASS):
        queue = waiting[k]
        while len(queue) > k:
            sequence = [queue.popleft() for _ in range(k)]
            room = capacity - sum(piece[2] for piece in sequence)
            if room:
                text, start, length = queue.popleft()
                head = min(room, length)
                sequence.append((text, start, head))
                if length > head:
                    put(text, start + head, length - head)
            if room and head < room:
                rest += sequence
            else:
                done.append(sequence)
        rest += queue
    rest += waiting[LAST_CLASS]
    sequence, room = [], capacity
    for text, start, length in rest:
        while length:
            head = min(room, length)
            sequence.append((text, start, head))
            start, length, room = start + head, length - head, room - head
            if not room:
                done.append(sequence)
                sequence, room = [], capacity
    return [*done, sequence] if sequence else done


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row for each piece of a document in a packed sequence.

    Returns doc_id, start (the document's ids before the piece), length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens (the document's length), sequence_id and offset (where the piece
    begins in its sequence). `tokenizer` is the JSON definition of a tokenizer that drops white
    space; `end` follows every document, so one that is null or empty is that id alone. The pieces
    of a sequence leave no gaps; only its end may need padding. Rows that repeat a document are
    packed as often as they occur. Other columns are not read.
    """
    docs = docs.select(doc_id, text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        encoder = word_encoder(tokenizer)
        for _, batch in ck.named_pieces(batches, text):
            ids, bounds = encoder.encode(batch.column(text), end)
            sequences = harmonic_sequences(np.diff(bounds), capacity)
            pieces = np.array([piece for sequence in sequences for piece in sequence], np.int64).reshape(-1, 3)
            documents, starts, lengths = pieces.T
            sizes = np.array([len(sequence) for sequence in sequences])
            of = np.repeat(np.arange(len(sequences)), sizes)
            before = np.cumsum(lengths) - lengths
            offsets = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
            first = bounds[documents] + starts
            raw = ids.astype("<u4").tobytes()
            for part in np.array_split(np.arange(len(pieces)), max(1, len(raw) >> 22)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(doc_id).take(pa.array(documents[part])), pa.array(starts[part]), pa.array(lengths[part]),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(first[part], (first + lengths)[part], strict=True)], pa.binary()),
                    pa.array(np.diff(bounds)[documents[part]]), pa.array(number + of[part]), pa.array(offsets[part]),
                ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            number += len(sequences)
        # Spark uses this worker again, for more texts and for other jobs, which need the memory.
        encoder.keep_common()

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.mapInArrow(pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
