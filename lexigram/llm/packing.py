"""Packing tokenized documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence.  Which pieces share a
sequence is decided on the histogram of their lengths alone: the longest
lengths are placed first, each into the shortest pack that exists so far, and
packs of equal content are one pattern with a count.  The histogram and its
patterns have at most as many entries as a sequence has lengths, so the driver
settles them at any corpus size.  Pieces then find their place by their rank among the
pieces of equal length.  Pieces as long as a sequence fill one each and need no rank.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lexigram.llm.shards import SLICE_BYTES
from lexigram.llm.token_cache import TokenCache, kept_by_worker
from lexigram.llm.words import Words, ranges, slices
from lexigram.sources.stored import write_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# A control character that is a token of its own and hardly occurs in texts.
MARK = "\x01"
# Pieces of one length are ranked in parts of about this many, however common the length.
RANK_ROWS = 1 << 15


def packing_patterns(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Shortest-pack-first packing of ``counts[n]`` pieces of each length n.

    Returns how often each pattern occurs and its piece lengths, longest first.
    No pattern holds more than ``len(counts) - 1`` tokens.
    """
    capacity = len(counts) - 1
    packs: list[tuple[int, int, int, list[int]]] = []  # filled, tie-breaker, times, lengths
    made = count()

    def add(filled: int, times: int, lengths: list[int]) -> None:
        heapq.heappush(packs, (filled, next(made), times, lengths))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left and packs and packs[0][0] + length <= capacity:
            filled, _, times, lengths = heapq.heappop(packs)
            used = min(times, left)
            left -= used
            if times > used:
                add(filled, times - used, lengths)
            add(filled + length, used, [*lengths, length])
        # A new pack is the shortest one, so it takes pieces of this length until it is full.
        times, rest = divmod(left, capacity // length)
        for times, pieces in ((times, capacity // length), (min(rest, 1), rest)):
            if times:
                add(pieces * length, times, [length] * pieces)
    return [(times, lengths) for _, _, times, lengths in sorted(packs)]


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go, by rank.

    Entry i covers the pieces of length ``keys[i] >> 40`` from rank ``keys[i]``'s low
    40 bits on: the first goes to sequence ``sequences[i]``, the next to the one
    after it, all at token ``offsets[i]``.  ``used`` sequences hold them all.
    """

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    used: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Places:
        placed = np.zeros(len(counts), np.int64)
        entries, sequence = [], 0
        for times, lengths in packing_patterns(counts):
            offset = 0
            for length in lengths:
                entries.append(((length << 40) + int(placed[length]), sequence, offset))
                placed[length] += times
                offset += length
            sequence += times
        entries.sort()
        table = np.array(entries, np.int64).reshape(-1, 3)
        return cls(table[:, 0], table[:, 1], table[:, 2], sequence)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << 40) + rank
        at = np.searchsorted(self.keys, key, "right") - 1
        return self.sequences[at] + key - self.keys[at], self.offsets[at]


def encode_words(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts``, words without white space, and the number of ids of each.

    They are encoded as one text with marks between, which is faster than one by
    one; words that hold a mark themselves are done on their own.
    """

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    (mark,) = encode(MARK)
    ids = np.array(encode(f" {MARK} ".join("" if MARK in text else text for text in texts)), np.uint32)
    bounds = np.flatnonzero(ids == mark)
    sizes = np.diff(np.concatenate([[-1], bounds, [len(ids)]])) - 1
    ids = np.delete(ids, bounds)
    for k, text in enumerate(texts):
        if MARK in text:
            own = encode(text)
            ids = np.insert(ids, sizes[:k].sum(), own)
            sizes[k] = len(own)
    return ids, sizes


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text), cut into pieces of at most ``sequence_tokens``.

    The tokenizer must drop white space, so that a text's ids are those of its
    words one after another; every distinct word is then encoded once per Python worker.
    An end-of-document id follows each document.  Returns doc_id, ``start``
    (the document's ids before the piece), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        known = kept_by_worker(f"word ids {hash(shared.value)}", lambda: TokenCache((END_ID,)))
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part["text"])
            data = words.data.tobytes()

            def encode(example: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                spans = zip(words.starts[example].tolist(), words.ends[example].tolist())
                return encode_words(tokenizer, [data[a:b].decode() for a, b in spans])

            # The end-of-document id lies at the start of the known ids.
            place, ends = known.entries(words.hashes(), encode), words.rows[1:]
            sizes = np.insert(known.sizes[place], ends, 1)
            ids = known.ids[ranges(np.insert(known.firsts[place], ends, 0), sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.rows + np.arange(len(words.rows))]
            tokens = np.diff(ends)
            pieces = -(-tokens // sequence_tokens)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = ranges(np.zeros(len(tokens), np.int64), pieces) * sequence_tokens
            offsets = pa.py_buffer((np.append(ends[row] + start, len(ids)) * 4).astype(np.int32))
            yield from pa.table({
                "doc_id": part["doc_id"].take(pa.array(row)),
                "start": start,
                "length": np.minimum(tokens[row] - start, sequence_tokens),
                "doc_tokens": tokens[row],
                "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)]),
            }).combine_chunks().to_batches()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (see ``token_pieces``).

    The pieces of a sequence follow each other without gaps from offset 0.
    Sequence ids are distinct, but not consecutive.
    """
    names = pieces.columns
    # Stored with a number of its own, each piece keeps its place if tasks are repeated.
    pieces = write_table(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    full, shorter = pieces.where(F.col("length") == sequence_tokens), pieces.where(F.col("length") < sequence_tokens)
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, times in shorter.groupBy("length").count().collect():
        counts[length] = times
    places = Places.of(counts)

    parts = counts // RANK_ROWS + 1
    first_part = np.cumsum(parts) - parts
    # One row for each possible length.
    lengths = pieces.sparkSession.createDataFrame(
        list(zip(range(len(parts)), parts.tolist(), first_part.tolist())), "length long, parts long, first_part long"
    )
    part = F.col("first_part") + F.pmod(F.xxhash64("piece"), F.col("parts"))
    parted = shorter.join(F.broadcast(lengths), "length").select(*names, "piece", part.alias("part"))
    sizes = np.zeros(int(parts.sum()), np.int64)
    for number, times in parted.groupBy("part").count().collect():
        sizes[number] = times
    before = np.cumsum(sizes) - sizes
    before -= np.repeat(before[first_part], parts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = before[batch["part"].to_numpy()] + batch["rank"].to_numpy() - 1
            sequence, offset = places.find(batch["length"].to_numpy(), rank)
            columns = [*(batch[name] for name in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    ranked = parted.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy("piece")))
    schema = T.StructType([*pieces.select(*names).schema, *T.StructType.fromDDL("sequence_id long, offset long")])
    alone = full.select(*names, (F.col("piece") + places.used).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return ranked.mapInArrow(place, schema).unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of at most ``sequence_tokens`` tokens.

    Every token id lies in exactly one of the returned pieces.  A null or empty
    text is its end-of-document id alone; repeated rows are packed once each.
    """
    return pack(token_pieces(docs, tokenizer_file, sequence_tokens), sequence_tokens)
