"""Packing of documents into fixed training windows, keeping their order.

Documents follow one another in ascending key order.  A dynamic program chooses
where to cut this stream of ids: it minimises padding plus a penalty for every
cut that falls inside a document, lower at a sentence end than inside a sentence.
Padding grows linearly as a window gets shorter, so the best previous cut is a
sliding-window minimum, which a monotone queue gives in constant time per cut.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.lookups import give_back_memory
from loadwright.llm.tokens import load_tokenizer, vocabulary

WINDOW = 1024
SENTENCE_PENALTY = 2.0
TRUNCATION_PENALTY = 12.0
#: Distance of the extra cut points that are offered inside long sentences.
STRIDE = 16
#: Ids that one run of the dynamic program covers; the stream ends a window there.
SEGMENT_IDS = 1 << 20


def choose_cuts(points: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The cheapest cuts out of `points` (ascending, first 0, last the end, gaps at most `window`).

    A window of n ids costs `window - n` for padding, or nothing where n is a power
    of two, plus the penalty of the point that ends it.
    """
    at, cost_of = points.tolist(), penalties.tolist()
    halves = []
    for length in (window // 2, window // 4):
        found = np.searchsorted(points, points - length)
        halves.append(np.where(points[found] == points - length, found, -1).tolist())
    cost, back = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # (cost + position, index), both ascending
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        best, previous = queue[0]
        best += window - here
        for half in halves:
            i = half[j]
            if i >= 0 and cost[i] < best:
                best, previous = cost[i], i
        cost[j], back[j] = total, _ = best + cost_of[j], previous
        key = total + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = back[j]
        cuts.append(at[j])
    return np.array(cuts[::-1], dtype=np.int64)


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts in a stream of ids, with their penalties: document ends, sentence ends, and points in long sentences."""
    kind = np.zeros(len(ids) + 1, dtype=np.int8)  # 1: inside a sentence, 2: a sentence's end, 3: a document's end
    kind[1:] = 2 * ends_sentence[ids]
    kind[0] = 2
    kind[doc_ends] = 3
    natural = np.flatnonzero(kind)
    extra = (np.diff(natural) - 1) // STRIDE
    step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    kind[np.repeat(natural[:-1], extra) + step * STRIDE] = 1
    points = np.flatnonzero(kind)
    penalties = np.array([0, TRUNCATION_PENALTY, SENTENCE_PENALTY, 0])[kind[points]]
    return points, penalties


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """By id: whether the token closes a sentence or a line (byte-level vocabularies write a line break as Ċ)."""
    return np.array([token.endswith((".", "!", "?", "Ċ", "。", "！", "？")) for token in vocabulary(path)])


def pack_stream(doc_ids: list[int], encoded: list[bytes], ends: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Pieces of one run of documents, each with its window (numbered from 0) and place there."""
    stream = b"".join(encoded)
    ids = np.frombuffer(stream, dtype="<u4")
    lengths = np.array([len(x) // 4 for x in encoded], dtype=np.int64)
    doc_ends = np.cumsum(lengths)
    doc_starts = doc_ends - lengths
    cuts = choose_cuts(*cut_points(ids, doc_ends, ends, window), window)
    starts = np.union1d(cuts[:-1], doc_starts)
    stops = np.append(starts[1:], len(ids))
    doc = np.searchsorted(doc_ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right") - 1
    return {
        "doc_id": np.array(doc_ids, dtype=np.int64)[doc],
        "start": starts - doc_starts[doc],
        "length": stops - starts,
        "ids_crc32": np.array([zlib.crc32(stream[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], dtype=np.int64),
        "doc_tokens": lengths[doc],
        "sequence_id": sequence,
        "offset": starts - cuts[sequence],
    }


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pack `docs` (doc_id, text) into windows of at most `window` ids; one row per piece of a document.

    Every document is followed by `end_id`; a null or empty text is that id alone.
    Repeated rows are packed as often as they occur.  An empty table gives no rows.
    Columns besides doc_id and text are ignored.  `sequence_id` ascends with the
    document order inside a task's range of documents and is unique overall.
    """

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        give_back_memory()
        encode, ends = load_tokenizer(tokenizer).encode, sentence_ends(tokenizer)
        tail = np.array([end_id], dtype="<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 33
        doc_ids, encoded, size = [], [], 0

        def flush():
            nonlocal next_sequence, doc_ids, encoded, size
            pieces = pack_stream(doc_ids, encoded, ends, window)
            pieces["sequence_id"] = pieces["sequence_id"] + next_sequence
            next_sequence = int(pieces["sequence_id"][-1]) + 1
            doc_ids, encoded, size = [], [], 0
            return pa.RecordBatch.from_pydict(pieces)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                encoded.append(encode(text.as_py()) + tail)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield flush()
        if doc_ids:
            yield flush()

    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(pack, PIECES)
