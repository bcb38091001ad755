"""Byte-level BPE encoding and decoding over a published vocabulary.

A piece of text starts as its bytes.  A segment tree over the ranks of all
neighbouring pairs has the best pair at its root: the lowest rank, and the
leftmost of equals.  Merging it changes two neighbouring ranks, each a point
update, so a piece of n bytes takes n log n steps however long it is.

Text is cut before white space that follows other text.  No token crosses such a
border, so each distinct chunk is encoded once per Python worker and whole texts are
put together from the chunks' ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import carrying, identified, unwrapped
from lexigram.llm.shards import SLICE_BYTES
from lexigram.llm.token_cache import TokenCache, kept_by_worker
from lexigram.llm.words import IS_SPACE, hash_spans, ranges, slices, text_bytes

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The last bytes of white space characters beyond ASCII, by the bytes before them.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_NO_PAIR = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(c): byte for c, byte in [*((b, b) for b in shown), *((256 + k, b) for k, b in enumerate(hidden))]}


class ByteBpe:
    """Encoder and decoder for a vocabulary file in the tokenizers library's JSON format."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        as_byte = byte_characters()
        to_bytes = lambda token: bytes(as_byte[c] for c in token)
        vocabulary = {to_bytes(token): number for token, number in config["model"]["vocab"].items() if all(c in as_byte for c in token)}
        self.special = {token["content"]: token["id"] for token in config["added_tokens"]}
        for content in self.special:
            vocabulary.pop(content.encode(), None)
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = (to_bytes(part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.tokens = {number: token for token, number in vocabulary.items()}
        self.tokens |= {number: content.encode() for content, number in self.special.items()}
        names = sorted(self.special, key=lambda name: (-len(name), name))
        self.special_names = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, by repeated merging of its best pair."""
        ids = [self.byte_ids[b] for b in piece]
        count = len(ids)
        if count < 2:
            return ids
        merges, leaves = self.merges, 1 << (count - 1).bit_length()
        # A leaf holds rank * count + position, so the least is the leftmost lowest rank.
        tree = [_NO_PAIR] * (2 * leaves)

        def update(at: int, right: int) -> None:
            found = merges.get((ids[at], ids[right])) if right < count else None
            node = leaves + at
            tree[node] = found[0] * count + at if found else _NO_PAIR
            while node > 1:
                node >>= 1
                best = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == best:
                    break
                tree[node] = best

        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        for at in range(count - 1):
            found = merges.get((ids[at], ids[at + 1]))
            if found:
                tree[leaves + at] = found[0] * count + at
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_PAIR:
            at = tree[1] % count
            gone = after[at]
            ids[at] = merges[ids[at], ids[gone]][1]
            after[at] = after[gone]
            ids[gone] = -1
            update(gone, count)
            if after[at] < count:
                before[after[at]] = at
            update(at, after[at])
            if before[at] >= 0:
                update(before[at], at)
        return [number for number in ids if number >= 0]

    def encode(self, text: str) -> list[int]:
        parts = self.special_names.split(text) if self.special_names else [text]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in SPLIT.findall(part):
                    ids += self.encode_piece(piece.encode())
        return ids


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of all rows start, and the number of the first chunk of each row."""
    space = IS_SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    after_space = np.zeros(len(wide), bool)
    for character in _WIDE_SPACES:
        same = at[wide] >= len(character)
        for back, byte in enumerate(reversed(character), 1):
            same &= data[np.maximum(at[wide] - back, 0)] == byte
        after_space |= same
    at = np.delete(at, wide[after_space])
    starts = np.unique(np.concatenate([at, offsets[:-1][np.diff(offsets) > 0]]))
    return starts, np.searchsorted(starts, offsets)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``ids`` to ``docs`` (doc_id, text and any other columns).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers; a null or
    empty text has none.  Names of special tokens in a text become those tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = str(hash(shared.value))
        bpe = kept_by_worker(f"bpe {name}", lambda: ByteBpe(shared.value))
        known = kept_by_worker(f"chunk ids {name}", TokenCache)
        for part in slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(part["text"])
            starts, rows = chunk_starts(data, offsets)
            ends, joined = np.append(starts[1:], len(data)), data.tobytes()

            def encode(example: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                spans = zip(starts[example].tolist(), ends[example].tolist())
                encoded = [bpe.encode(joined[a:b].decode()) for a, b in spans]
                return np.array([number for ids in encoded for number in ids], np.uint32), np.array([*map(len, encoded)])

            chunk = known.entries(hash_spans(data, starts, ends[: len(starts)]), encode)
            sizes = known.sizes[chunk]
            ids = known.ids[ranges(known.firsts[chunk], sizes)]
            bounds = np.concatenate([[0], np.cumsum(sizes)])[rows] * 4
            column = pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])
            yield from pa.table({"doc": part["doc"], "text": part["text"], "ids": column}).combine_chunks().to_batches()

    rows = identified(docs).select("doc", "text")
    return unwrapped(rows.mapInArrow(run, carrying(rows, "ids binary")), docs.columns)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids and any other columns) with ``text`` read from the ids.

    Special tokens are written out by name; bytes that are not UTF-8 become U+FFFD.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_by_worker(f"bpe {hash(shared.value)}", lambda: ByteBpe(shared.value)).tokens
        table = [tokens.get(number, b"") for number in range(max(tokens) + 1)]
        sizes = np.array([len(token) for token in table])
        joined, firsts = np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes
        for part in slices(batches, "ids", SLICE_BYTES):
            data, offsets = text_bytes(part["ids"])
            ids = np.frombuffer(data.tobytes(), np.uint32)
            text = joined[ranges(firsts[ids], sizes[ids])].tobytes()
            bounds = np.concatenate([[0], np.cumsum(sizes[ids])])[offsets // 4].tolist()
            texts = [text[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
            yield from pa.table({"doc": part["doc"], "text": pa.array(texts, pa.string()), "ids": part["ids"]}).combine_chunks().to_batches()

    names = encoded.columns if "text" in encoded.columns else [*encoded.columns, "text"]
    others = (F.col(f"`{name}`") for name in encoded.columns if name.lower() not in ("text", "ids"))
    rows = encoded.select(F.struct(*others).alias("doc"), "ids")
    return unwrapped(rows.mapInArrow(run, carrying(rows, "ids binary")), names)
