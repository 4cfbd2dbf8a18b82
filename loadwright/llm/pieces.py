"""SentencePiece encoding in which every piece keeps its place in the original text.

The text is normalised as the model file prescribes: at each place the longest
prefix found in the model's compiled character map is replaced.  Each normalised byte
remembers the original byte it came from, so a piece's span in the normalised text
projects onto the original bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁".encode()


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Fields of a serialised protocol-buffer message by number, the last value of each."""
    found: dict[int, int | bytes] = {}
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            found[key >> 3] = varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            found[key >> 3] = message[at : at + size]
            at += size
    return found


class CharacterMap:
    """The compiled character map: a double-array trie over bytes, then the replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.starts = np.array([self._step(self._base(0), byte) is not None for byte in range(256)]) if self.units else np.zeros(256, dtype=bool)

    def _base(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of text[at:]."""
        found, base = None, self._base(0)
        for i in range(at, len(text)):
            node = self._step(base, text[i])
            if node is None:
                break
            base = self._base(node)
            if self.units[node] >> 8 & 1:
                start = self.units[base] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found


class Normalizer:
    """Normalises text as a model prescribes and aligns the result with the original bytes."""

    def __init__(self, model: bytes):
        spec = _fields(_fields(model).get(3, b""))
        self.map = CharacterMap(spec.get(2) or bytes(4))
        self.dummy_prefix, self.trim, self.escape = spec.get(3, 1), spec.get(4, 1), spec.get(5, 1)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each (and their end) the offset of its original byte."""
        raw = np.frombuffer(text, dtype=np.uint8)
        out, origin, done = [], [], 0
        for at in np.flatnonzero(self.map.starts[raw]).tolist():
            if at >= done and (hit := self.map.longest(text, at)):
                out += [text[done:at], hit[1]]
                origin += [np.arange(done, at), np.full(len(hit[1]), at)]
                done = at + hit[0]
        out.append(text[done:])
        origin.append(np.arange(done, len(text)))
        normal, source = np.frombuffer(b"".join(out), dtype=np.uint8), np.concatenate(origin)
        if self.trim:
            space = normal == 32
            keep = ~(space & np.append(True, space[:-1]))
            normal, source = normal[keep], source[keep]
            if len(normal) and normal[-1] == 32:
                normal, source = normal[:-1], source[:-1]
        if not len(normal):
            return b"", np.array([len(text)])
        result = normal.tobytes()
        if self.dummy_prefix:
            result, source = b" " + result, np.append(source[0], source)
        if self.escape:
            source = np.repeat(source, np.where(np.frombuffer(result, dtype=np.uint8) == 32, len(SPACE_MARK), 1))
            result = result.replace(b" ", SPACE_MARK)
        return result, np.append(source, len(text))


class PieceEncoder:
    """Encodes texts with a model file that falls back to bytes, so that every piece has a known length."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        if not any(self.model.is_byte(i) for i in range(size)):
            raise ValueError(f"{path} has no byte pieces; spans need a model with byte fallback")
        self.lengths = np.array([1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).encode()) for i in range(size)])
        self.normalize = Normalizer(self.model.serialized_model_proto())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text, and the original byte offsets at which each piece begins and ends."""
        ids = np.asarray(self.model.encode_as_numpy(text), dtype=np.int32)
        _, origin = self.normalize(text.encode())
        ends = np.cumsum(self.lengths[ids])
        return ids, origin[ends - self.lengths[ids]], origin[ends]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode `docs` (doc_id, text): doc_id, ids, span_starts and span_ends (bytes of the original text), decoded.

    A null text counts as empty and gives empty arrays and an empty decoded text.
    Rows stay as they are, repeats included; other columns are ignored.
    """

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = load_encoder(model)
        numbers = pa.list_(pa.int32())
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [text or "" for text in part.column(1).to_pylist()]
                found = [encoder.encode(text) for text in texts]
                offsets = np.cumsum([0, *(len(ids) for ids, _, _ in found)]).astype(np.int32)
                arrays = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32)), type=numbers) for x in zip(*found, strict=True)]
                decoded = pa.array([encoder.model.decode(ids.tolist()) for ids, _, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays, decoded], names=["doc_id", "ids", "span_starts", "span_ends", "decoded"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, span_starts array<int>, span_ends array<int>, decoded string")
