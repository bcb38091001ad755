"""Quality rules, run as a cascade that stops at a document's first failure.

Every document gets its base measures.  Documents that pass the base limits go
through further rules, each of which sees only what the rules before it left.
On a sample of the documents, every rule is timed and its rejections counted;
the rules then run in the order of rejections per second.  The order decides how
much work is done, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import carrying, identified, unwrapped
from lexigram.llm.line_dedup import line_bounds
from lexigram.llm.shards import SLICE_BYTES
from lexigram.llm.token_cache import kept_by_worker
from lexigram.llm.words import Words, hash_spans, mix, slices, text_bytes, window_hashes, windows_inside

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each row."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def _duplicated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of these are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later


def measure(texts: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    """The base measures of every text; a null text has no words.

    ``word_chars`` counts the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line,
    and ``n_repeat_words`` the words in three-word windows that the text holds
    twice or more.
    """
    words = Words(texts)
    row_mix = mix(np.arange(len(words.rows), dtype=np.uint64))
    starts, ends, rows = line_bounds(words.data, words.offsets)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[filled]
    _, later = _duplicated(hash_spans(words.data, starts[filled], ends[filled]) ^ row_mix[line_row])

    at = windows_inside(words.rows, 3)
    word_row = words.row_of_word()
    repeated, _ = _duplicated(window_hashes(words.hashes(), 3)[at] ^ row_mix[word_row[at]])
    covered = np.zeros(len(words.starts), bool)
    for shift in range(3):
        covered[at[repeated] + shift] = True
    inside = ((words.data & 0xC0) != 0x80) & ~_is_any_of(words.data, b" \t\n\v\f\r")
    return {
        "n_words": np.diff(words.rows),
        "word_chars": _per_row(inside, words.offsets),
        "n_symbols": _per_row(_is_any_of(words.data, SYMBOLS), words.offsets),
        "n_dup_lines": np.bincount(line_row[later], minlength=len(rows) - 1),
        "n_repeat_words": _per_row(covered, words.rows),
    }


def _base_failed(part: dict[str, np.ndarray], min_words: int, max_repeated: int) -> np.ndarray:
    return (part["n_words"] < min_words) | (100 * part["n_repeat_words"] > max_repeated * part["n_words"])


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the texts and measures of some documents and flags those to drop."""

    name: str
    rejects: Callable[[pa.ChunkedArray, dict[str, np.ndarray]], np.ndarray]


def _many_symbols(texts: pa.ChunkedArray, measures: dict[str, np.ndarray]) -> np.ndarray:
    return 10 * measures["n_symbols"] > measures["n_words"]


def _odd_word_length(texts: pa.ChunkedArray, measures: dict[str, np.ndarray]) -> np.ndarray:
    chars, words = measures["word_chars"], measures["n_words"]
    return (chars < 3 * words) | (chars > 10 * words)


def _many_duplicate_lines(texts: pa.ChunkedArray, measures: dict[str, np.ndarray]) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return 2 * measures["n_dup_lines"] > _per_row(data == 10, offsets) + 1


def _kinds_by_character() -> np.ndarray:
    """1 for letters of any script, 2 for capital ones; the last code point stands for all after it."""
    return np.array([c.isalpha() * (1 + c.isupper()) for c in map(chr, range(0x40000))], np.uint8)


def _letter_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that starts at each byte of UTF-8 text, 0 within characters."""
    kinds = kept_by_worker("kinds of characters", _kinds_by_character)
    found = np.where(data < 0x80, kinds[data], 0)
    at = np.flatnonzero(data >= 0xC0)
    first = data[at]
    code = (first & np.where(first < 0xE0, 0x1F, np.where(first < 0xF0, 0x0F, 0x07))).astype(np.int64)
    for k, least in enumerate((0xC0, 0xE0, 0xF0), 1):
        longer = first >= least
        code[longer] = code[longer] << 6 | data[np.minimum(at[longer] + k, len(data) - 1)] & 0x3F
    found[at] = kinds[np.minimum(code, len(kinds) - 1)]
    return found


def _mostly_capitals(texts: pa.ChunkedArray, measures: dict[str, np.ndarray]) -> np.ndarray:
    data, offsets = text_bytes(texts)
    kinds = _letter_kinds(data)
    return 2 * _per_row(kinds == 2, offsets) > _per_row(kinds > 0, offsets)


def _many_words_without_letters(texts: pa.ChunkedArray, measures: dict[str, np.ndarray]) -> np.ndarray:
    words = Words(texts, lower=True)
    letter = ((words.data >= ord("a")) & (words.data <= ord("z"))) | (words.data >= 0x80)
    letters = np.concatenate([[0], np.cumsum(letter)])
    bare = letters[words.ends] == letters[words.starts]
    return 10 * _per_row(bare, words.rows) > 3 * measures["n_words"]


RULES = (
    Rule("many words without letters", _many_words_without_letters),
    Rule("mostly capitals", _mostly_capitals),
    Rule("many duplicate lines", _many_duplicate_lines),
    Rule("odd word length", _odd_word_length),
    Rule("many symbols", _many_symbols),
)


def _passing(part: pa.Table, measures: dict[str, np.ndarray], failed: np.ndarray) -> tuple[np.ndarray, pa.ChunkedArray, dict[str, np.ndarray]]:
    """Rows within the base limits, with their texts and measures."""
    left = np.flatnonzero(~failed)
    return left, part["text"].take(pa.array(left)), {name: values[left] for name, values in measures.items()}


def rule_costs(docs: DataFrame, rules: tuple[Rule, ...], limits: tuple[int, int], sample_rows: int) -> DataFrame:
    """Each rule's seconds and rejections, one row per rule and task.

    The rules run over a sample of ``docs``, on what the base limits leave of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            measures = measure(part["text"])
            _, texts, measures = _passing(part, measures, _base_failed(measures, *limits))
            names, seconds, rejected = [], [], []
            for rule in rules:
                began = time.perf_counter()
                flags = rule.rejects(texts, measures)
                seconds.append(time.perf_counter() - began)
                names.append(rule.name)
                rejected.append(int(flags.sum()))
            yield pa.RecordBatch.from_pydict({"rule": names, "seconds": seconds, "rejected": rejected})

    sample = docs.select("text").sample(0.1, seed=1).limit(sample_rows)
    return sample.mapInArrow(run, "rule string, seconds double, rejected long")


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...], limits: tuple[int, int], sample_rows: int) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample, highest first."""
    costs = rule_costs(docs, rules, limits, sample_rows).groupBy("rule").agg(F.sum("rejected"), F.sum("seconds"))
    rate = {name: rejected / max(seconds, 1e-9) for name, rejected, seconds in costs.collect()}
    return tuple(sorted(rules, key=lambda rule: -rate.get(rule.name, 0)))


def judge_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    sample_rows: int = 2000,
) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with measures and a verdict.

    Adds the base measures (see ``measure``), ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated_percent`` percent of them in
    repeated windows) and ``kept``: the document passes the base limits and every
    rule.  New columns replace those of the same names.  Null and empty texts
    have no words and fail.
    """
    limits = min_words, max_repeated_percent
    ordered = cascade_order(docs, rules, limits, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            measures = measure(part["text"])
            failed = _base_failed(measures, *limits)
            left, texts, own = _passing(part, measures, failed)
            for rule in ordered:
                passed = ~rule.rejects(texts, own)
                if not passed.all():
                    left, texts = left[passed], texts.filter(pa.array(passed))
                    own = {name: values[passed] for name, values in own.items()}
            kept = np.zeros(part.num_rows, bool)
            kept[left] = True
            columns = {"doc": part["doc"], "text": part["text"], **measures, "base_failed": failed, "kept": kept}
            yield from pa.table(columns).combine_chunks().to_batches()

    rows = identified(docs).select("doc", "text")
    added = ", ".join([*(f"{name} long" for name in MEASURES), "base_failed boolean", "kept boolean"])
    return unwrapped(rows.mapInArrow(run, carrying(rows, added)), docs.columns)
