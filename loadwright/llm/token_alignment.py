"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of both sides that overlap, directly or through others, form a group: a group ends
where both sides end a token.  Every token points to the farthest-right token of the other
side that overlaps it, and repeated doubling of these pointers brings each token to the
last one of its group in a number of steps that grows with the logarithm of its length.

Neither side has tokens across the start of a word, so a chunk of documents aligns each
of its distinct words once.  Pairs of ids are counted over the whole corpus in shards
that hold all pairs of an id of the second side.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.lookups import ANSWERS, KEY_BITS, REQUESTS, answer, answers_in_order, ask, distinct_keys, pack, shard_bits, text_chunks, unpack
from loadwright.session import run_folder

#: Where a new word starts: at a space after anything but white space.  Spaces at the end belong to the last word.
WORD_START = re.compile(r"(?<=\S)(?= +[^ ])")
#: Words that can follow one another in one call of a tokenizer.
PLAIN_WORD = re.compile(r" \S(?:.*\S)?", re.DOTALL)
#: Words in such a call: the libraries need far more memory than the ids that they return.
WORDS_AT_ONCE = 10_000
#: A key is a scrambled id of the second side, so that shards get equal shares, and an id of the first.
A_BITS = 20
B_BITS = KEY_BITS - A_BITS
SCRAMBLE = 0x9E3779B1
UNSCRAMBLE = pow(SCRAMBLE, -1, 1 << B_BITS)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNKS = "chunk long, doc_ids array<long>, digests array<string>, counts binary, sizes binary, codes binary, word_links binary, pairs binary, links binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class ByteLevelSide:
    """Ids of a byte-level tokenizer file; the strings of its special tokens are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write each byte as one character.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)


class PieceSide:
    """Ids of a SentencePiece model that puts a space before the text; its pieces as bytes, with plain spaces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self.bytes = [bytes([int(x[3:-1], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.lengths = np.array([len(x) for x in self.bytes])

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a text that starts with a space, or None if their bytes differ from it."""
        ids = self.model.encode_as_numpy(text[1:]).astype(np.int64)
        return ids if b"".join(map(self.bytes.__getitem__, ids.tolist())) == text.encode() else None


@lru_cache(maxsize=2)
def load_sides(tokenizer: str, model: str) -> tuple[ByteLevelSide, PieceSide]:
    return ByteLevelSide(tokenizer), PieceSide(model)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the number of the first side's token that ends its group.

    The ends are byte offsets, ascending, and both sides end at the same one.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)  # the other side's token over the last byte
    closes = b_ends[over_a] == a_ends
    farthest = np.concatenate([np.where(closes, np.arange(n), n + over_a), over_b])
    while True:
        farther = farthest[farthest]
        if np.array_equal(farther, farthest):
            return farthest[:n], farthest[n:]
        farthest = farther


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of each overlapping pair, and the byte offset where the pair's overlap ends."""
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), ends


class Words:
    """Aligned words: for each its counts, its groups as text, and the keys of its linked pairs."""

    def __init__(self, words: list[str], a: ByteLevelSide, b: PieceSide):
        self.counts = np.zeros((len(words), len(COUNTS)), dtype=np.int64)
        self.groups: list[str | None] = [""] * len(words)
        self.n_links = np.zeros(len(words), dtype=np.int64)
        self.keys, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        plain = [i for i, word in enumerate(words) if PLAIN_WORD.fullmatch(word)]
        for first in range(0, len(plain), WORDS_AT_ONCE):
            self._align(plain[first : first + WORDS_AT_ONCE], words, a, b, found)
        for i in sorted(set(range(len(words))).difference(plain)):
            self._align([i], words, a, b, found)
        of_word = np.concatenate(found)
        order = np.argsort(of_word, kind="stable")
        self.keys = np.concatenate(self.keys)[order]

    def _align(self, chosen: list[int], words: list[str], a: ByteLevelSide, b: PieceSide, found: list[np.ndarray]) -> None:
        """Align words that are encoded as one text; where the bytes differ, in ever smaller parts."""
        if not chosen:
            return
        text = "".join(map(words.__getitem__, chosen))
        b_ids = b.encode(text)
        if b_ids is None:
            if len(chosen) == 1:
                self.groups[chosen[0]] = None
            else:
                for part in (chosen[: len(chosen) // 2], chosen[len(chosen) // 2 :]):
                    self._align(part, words, a, b, found)
            return
        a_ids = a.encode(text)
        a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
        word_ends = np.cumsum([len(words[i].encode()) for i in chosen])
        last_a, last_b = group_ends(a_ends, b_ends)
        ends_group = last_a == np.arange(len(a_ids))
        link_a, link_b, link_ends = links(a_ends, b_ends)
        chosen = np.array(chosen)
        for column, ends in enumerate((a_ends, b_ends, a_ends[ends_group], link_ends)):
            self.counts[chosen, column] = np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
        found.append(chosen[np.searchsorted(word_ends, link_ends)])
        self.keys.append(b_ids[link_b] * SCRAMBLE % (1 << B_BITS) << A_BITS | a_ids[link_a])
        a_parts = self._joined(a_ids, last_a)
        b_parts = self._joined(b_ids, last_b)
        both = [f"{x}|{y}" for x, y in zip(a_parts, b_parts, strict=True)]
        first = 0
        for i, n in zip(chosen.tolist(), self.counts[chosen, 2].tolist(), strict=True):
            self.groups[i] = both[first] if n == 1 else ";".join(both[first : first + n])
            first += n

    @staticmethod
    def _joined(ids: np.ndarray, group: np.ndarray) -> list[str]:
        """The ids of each group, joined by commas."""
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, dtype=int)
        texts = list(map(str, ids.tolist()))
        return [texts[i] if j - i == 1 else ",".join(texts[i:j]) for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)], strict=True)]


def align_chunks(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """`docs` (doc_id, text) in chunks: what each document alone tells, and its words with their linked pairs."""

    def align(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), *[pa.binary()] * 6]
        for chunk, (doc_ids, texts) in text_chunks(batches):
            index: dict[str, int] = {}
            codes = [np.array([index.setdefault(word, len(index)) for word in WORD_START.split(" " + text.decode())] if text else [], dtype=np.int64) for text in texts]
            del texts
            words = Words(list(index), *load_sides(tokenizer, model))
            del index
            counts, digests = np.zeros((len(codes), len(COUNTS)), dtype=np.int64), []
            for i, code in enumerate(codes):
                groups = list(map(words.groups.__getitem__, code.tolist()))
                if not groups or None in groups:
                    codes[i] = code[:0]
                    digests.append("")
                else:
                    counts[i] = words.counts[code].sum(axis=0)
                    digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest())
            used = np.concatenate(codes)
            times = np.bincount(used, minlength=len(words.counts))
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order))
            n_links = words.counts[:, 3]
            pairs, place = distinct_keys(words.keys)
            own = np.bincount(place, weights=np.repeat(times, n_links), minlength=len(pairs)).astype(np.int64)
            first = np.cumsum(n_links) - n_links
            ranked = n_links[order]
            link_order = np.repeat(first[order] - np.cumsum(ranked) + ranked, ranked) + np.arange(ranked.sum())
            packed = [counts.ravel(), np.array([len(x) for x in codes]), rank[used], ranked, np.concatenate([np.diff(pairs, prepend=0), own]), place[link_order]]
            values = [chunk, doc_ids, digests, *map(pack, packed)]
            names = [field.split()[0] for field in CHUNKS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names=names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(align, CHUNKS)


def count_pairs(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Twice the count of each pair, plus one if no pair of its second id is more frequent."""
    starts = np.flatnonzero(np.append(True, np.diff(keys >> A_BITS) != 0)) if len(keys) else np.zeros(0, dtype=int)
    most = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(keys)))) if len(keys) else totals
    return 2 * totals + (totals == most)


def align_tokens(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Align the tokens of each text of `docs` (doc_id, text) by a byte-level tokenizer file (A) and a piece model (B).

    Both encode the text with a space before it.  Returns per document the numbers of
    tokens, groups and links (overlapping pairs of an A and a B token); n_best, the links
    whose pair of ids is the most frequent one of its B id in the corpus, ties included;
    count_sum, the corpus's counts of the links' pairs, added up; and a digest of all
    groups.  Texts that are null, empty or changed by the piece model's normalisation have
    no tokens: zeros and an empty digest.  Repeated rows count as often as they occur;
    other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token-alignment")
    align_chunks(docs, tokenizer, model).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{folder}/chunks")
    n_pairs = chunks.agg(F.coalesce(F.sum(F.octet_length("pairs")), F.lit(0))).first()[0] // 4
    bits = shard_bits(n_pairs)

    def ask_pairs(batches: Iterator) -> Iterator:
        for batch in batches:
            for chunk, pairs in zip(batch["chunk"].to_pylist(), batch["pairs"].to_pylist(), strict=True):
                steps, own = np.split(unpack(pairs), 2)
                if len(own):
                    yield ask(chunk, np.cumsum(steps), own, bits)

    answers = answer(chunks.select("chunk", "pairs").mapInArrow(ask_pairs, REQUESTS), resolve=count_pairs)

    def finish(table, answers):
        import pyarrow as pa

        row = table.to_pylist()[0]
        sizes, codes, n_links, place = (unpack(row[name]) for name in ("sizes", "codes", "word_links", "links"))
        found = answers_in_order(answers)[place]
        starts = np.cumsum(n_links) - n_links
        columns = dict(zip(COUNTS, unpack(row["counts"]).reshape(-1, len(COUNTS)).T, strict=True))
        doc_ends = np.cumsum(sizes)
        for name, values in (("n_best", found & 1), ("count_sum", found >> 1)):
            before = np.append(0, np.cumsum(values))
            of_word = before[starts + n_links] - before[starts]
            before = np.append(0, np.cumsum(of_word[codes]))
            columns[name] = before[doc_ends] - before[doc_ends - sizes]
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), **columns, "groups_sha256": row["digests"]})

    return chunks.drop("pairs").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, ALIGNED)
