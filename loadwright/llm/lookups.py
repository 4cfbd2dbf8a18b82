"""Totals of a corpus for the keys that each chunk of it asks for.

Counting n-grams or pairs of ids as one row each would move far more bytes than the
texts themselves.  Here a chunk of documents lists its distinct keys once, sorted and
packed, cut into shards by the keys' leading bits.  The task of a shard adds up the
amounts of equal keys and answers every chunk in the order in which it asked, without
repeating the keys.  Keys are hashes, so no shard has more than its share, and a key
that is frequent in the corpus still comes at most once from each chunk.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from loadwright.llm.tokens import load_tokenizer

#: Hashes are cut to whole numbers below 2 to this power.
KEY_BITS = 52
#: Keys that a shard's task holds at a time, on average.
SHARD_KEYS = 4_000_000
#: Keys of a shard that are unpacked and sorted together.
KEYS_AT_ONCE = 1_000_000
#: Beyond this many shards their tasks grow instead, so that a chunk never sends rows of a few keys.
MAX_SHARD_BITS = 17
#: Bytes of text in a chunk, beyond which a new one starts.
CHUNK_BYTES = 8_000_000
#: Rows that are taken out of a batch together.
ROWS_AT_ONCE = 256
#: Bytes from which a block of memory goes back to the system when it is freed, and the C library's numbers of such options.
LARGE_BLOCK = 6_000_000
M_MMAP_THRESHOLD, M_TRIM_THRESHOLD = -3, -1

REQUESTS = "chunk long, shard long, keys binary, amounts binary"
ANSWERS = "chunk long, shard long, totals binary, tally long"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: first all lowest bytes, then all second ones, and so on."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values, dtype="<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and each key's place among them.

    Gives what `np.unique` gives, several times faster: the leading bits of a key and its
    index fit one number, and sorting numbers is faster than sorting indices.
    """
    if not len(keys):
        return keys, np.zeros(0, dtype=np.int64)
    index_bits = len(keys).bit_length()
    dropped = max(0, int(keys.max()).bit_length() + index_bits - 63)
    order = keys >> dropped  # changed in place from here on: a chunk has millions of keys
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    ordered = keys[order]
    if np.any(ordered[1:] < ordered[:-1]):  # keys that differ in the dropped bits only
        again = np.argsort(ordered, kind="stable")
        order, ordered = order[again], ordered[again]
    first = np.append(True, ordered[1:] != ordered[:-1])
    found = ordered[first]
    place = np.cumsum(first, out=ordered)
    place -= 1
    inverse = np.empty(len(keys), dtype=np.int64)
    inverse[order] = place
    return found, inverse


def add_counts(keys: np.ndarray, amounts: np.ndarray, more: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct `keys` and their amounts with those of `more` added, which are ascending and distinct too.

    `amounts` may be changed in place.  Nothing is sorted, so few added keys cost little.
    """
    place = np.searchsorted(keys, more)
    known = place < len(keys)
    known[known] = keys[place[known]] == more[known]
    amounts[place[known]] += counts[known]
    place = place[~known]
    return np.insert(keys, place, more[~known]), np.insert(amounts, place, counts[~known])


@cache
def free_large_blocks_at_once():
    """Have this worker return large blocks as soon as they are freed; gives the memory pool that Arrow used until then.

    Otherwise a worker keeps up to the most that a task needed, also while it waits for its next task.
    """
    import pyarrow as pa

    earlier = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)
    if set_option:
        set_option(M_MMAP_THRESHOLD, LARGE_BLOCK)
        set_option(M_TRIM_THRESHOLD, 2 * LARGE_BLOCK)
    return earlier


def give_back_memory() -> None:
    """Return freed memory to the system; Arrow and C libraries otherwise keep the most that a past task needed."""
    free_large_blocks_at_once().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def drop_tokenizers() -> None:
    """Free what an earlier step's tokenizers and their words take up in this worker, for a step that needs none."""
    load_tokenizer.cache_clear()
    give_back_memory()


def text_chunks(batches: Iterator, size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[list]]]:
    """Number and columns of each chunk of a task's rows; the last column is the text, as bytes, where null counts as empty."""
    from pyspark import TaskContext

    drop_tokenizers()
    number, columns, waiting = TaskContext.get().partitionId() << 32, None, 0
    parts = (batch.slice(first, ROWS_AT_ONCE) for batch in batches for first in range(0, len(batch), ROWS_AT_ONCE))
    for part in parts:
        for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
            columns = columns or [[] for _ in row]
            for column, value in zip(columns, (*row[:-1], row[-1] or b""), strict=True):
                column.append(value)
            waiting += len(columns[-1][-1])
            if waiting >= size:
                yield number, columns
                number, columns, waiting = number + 1, None, 0
                give_back_memory()
    if columns:
        yield number, columns


def shard_bits(keys: int) -> int:
    """How many leading bits name the shard of a key, for about so many keys in all chunks together."""
    return min(MAX_SHARD_BITS, (max(0, keys - 1) // SHARD_KEYS).bit_length())


def ask(chunk: int, keys: np.ndarray, amounts: np.ndarray, bits: int, key_bits: int = KEY_BITS):
    """The rows in which a chunk asks for its keys (ascending, distinct) and adds its own amounts to them."""
    import pyarrow as pa

    lead = keys >> (key_bits - bits)
    first = np.flatnonzero(np.diff(lead, prepend=-1))
    shards, ranges = lead[first], list(pairwise([*first.tolist(), len(keys)]))
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([chunk] * len(ranges), pa.int64()),
        "shard": pa.array(shards, pa.int64()),
        "keys": pa.array([pack(np.diff(keys[a:b], prepend=0)) for a, b in ranges], pa.binary()),
        "amounts": pa.array([pack(amounts[a:b]) for a, b in ranges], pa.binary()),
    })


def total_amounts(table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in a shard's requests, ascending, and the sums of their amounts; few requests are unpacked at a time."""
    give_back_memory()
    found, totals = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    keys, amounts, waiting = [], [], 0
    for i in range(len(table)):
        keys.append(np.cumsum(unpack(table["keys"][i].as_py())))
        amounts.append(unpack(table["amounts"][i].as_py()))
        waiting += len(keys[-1])
        if waiting >= KEYS_AT_ONCE or i == len(table) - 1:
            more, place = distinct_keys(np.concatenate(keys))
            sums = np.zeros(len(more), dtype=np.int64)
            np.add.at(sums, place, np.concatenate(amounts))
            found, totals = add_counts(found, totals, more, sums)
            keys, amounts, waiting = [], [], 0
    return found, totals


def answer(requests: DataFrame, resolve: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None, tally: Callable[[np.ndarray, np.ndarray], int] | None = None) -> DataFrame:
    """Totals over all chunks for each row of `requests`.

    `resolve` may turn a shard's distinct keys and totals into other answers.  `tally`
    makes one number of them, which stands in one row of the shard (0 in its others).
    """

    def add_up(table):
        import pyarrow as pa

        found, totals = total_amounts(table)
        values = resolve(found, totals) if resolve else totals
        answers = [pack(values[np.searchsorted(found, np.cumsum(unpack(keys.as_py())))]) for keys in table["keys"]]
        return pa.table({
            "chunk": table["chunk"],
            "shard": table["shard"],
            "totals": pa.array(answers, pa.binary()),
            "tally": pa.array([tally(found, totals) if tally else 0, *[0] * (len(answers) - 1)], pa.int64()),
        })

    return requests.groupBy("shard").applyInArrow(add_up, ANSWERS)


def answers_in_order(table) -> np.ndarray:
    """All answers to one chunk, in the order of its keys."""
    give_back_memory()
    found = sorted(zip(table["shard"].to_pylist(), table["totals"].to_pylist(), strict=True))
    return np.concatenate([unpack(x) for _, x in found]) if found else np.zeros(0, dtype=np.int64)
