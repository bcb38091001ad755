"""Scoring documents by cross-entropy difference.

Two bigram models of the same form share one vocabulary: one is trained on target
documents (say, those labelled as good), the other on the whole corpus.  A
document's score is its mean loss per word under the target model less that under
the background model; the lower, the more it resembles the target.

Every word counts, however rare.  Words and pairs common enough to matter on their own
are counted first, adding up within each task, and known to every task.  Each other pair
travels once, from its text to a shard, which both counts it and returns its losses.
A rare word's pairs all lie in the shard of that word, which so has all its counts; other
pairs are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import LAST_ID, flagged, id_masks, identified
from lexigram.llm.shards import SLICE_BYTES, packed, schema_of, shard_count, unpacked
from lexigram.llm.words import Words, mix, slices
from lexigram.sources.stored import write_table

# A word or pair that makes up more than this share of all words is known to every task.
COMMON_SHARE = 2.0**-18
SHARD_BYTES = 16 << 20
# Distinct words of its texts that a task adds up before it sends their counts.
HELD_WORDS = 1 << 19
# Weight of the single-word model, in words, against what follows a word.
SMOOTHING = 50.0
# Sets the word before apart from the word itself in the hash of a pair.
_BEFORE = np.uint64(0x9E3779B97F4A7C15)
# Marks the keys of pairs whose second word is rare.
_RARE = np.uint64(1 << 63)

# What is known of each text, and what shards return for the texts of a slice.
_TEXTS = {"docs": np.int64, "texts": np.int32, "words": np.int64, "background": np.float64, "target": np.float64}
_COUNTS = ("total", "total_last", "target", "target_last")


@dataclass(frozen=True)
class Vocabulary:
    """The common words (sorted hashes) with their counts, and what is known of all words.

    ``counts`` has a row and ``totals`` a number for each of ``_COUNTS``.
    """

    hashes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    distinct: int

    def keys(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """A key for every word and the one before it, and a hash that deals the keys out.

        From the top, a key holds the second word, the first, and whether it ends a text.
        Common words have their number there, rare ones bits of their hash.
        """
        word, (first, last) = words.hashes(), _borders(words)
        at, common = _find(self.hashes, word)
        at = at.astype(np.uint64)

        def before(bits: int) -> np.ndarray:
            own = np.where(common, at + np.uint64(1), np.uint64(1 << (bits - 1)) | word >> np.uint64(65 - bits))
            own = np.concatenate([np.zeros(1, np.uint64), own])[:-1]
            own[first] = 0
            return own << np.uint64(1)

        key = np.where(common, at << np.uint64(45) | before(44), _RARE | word >> np.uint64(26) << np.uint64(25) | before(24))
        route = mix(np.where(common, key, word))
        key[last] |= np.uint64(1)
        return key, route

    def start_loss(self, model: int) -> float:
        """What each text adds to the losses of its pairs (model 0: background, 1: target)."""
        return float(np.log(self.totals[2 * model + 1] + SMOOTHING))

    def losses(self, key: np.ndarray, times: np.ndarray, model: int) -> np.ndarray:
        """The losses of distinct, sorted keys, seen ``times`` times by a model.

        All keys of a rare word must be there.  A pair's negative log probability is that
        of its count less that of the word before it.  The latter is added where that word
        itself ends a pair, so each loss needs the counts of one word only.
        """
        last, common = (key & np.uint64(1)).astype(bool), key < _RARE
        either = _numbered(key >> np.uint64(1))
        seen = np.bincount(either, times)[either]
        own = _numbered(key >> np.uint64(25))
        words, ends = (np.bincount(own, values)[own] for values in (times, times * last))
        words[common], ends[common] = self.counts[2 * model : 2 * model + 2, (key[common] >> np.uint64(45)).astype(np.int64)]
        alone = (words + 1) / (self.totals[2 * model] + self.distinct)
        return (np.where(last, 0, np.log(words - ends + SMOOTHING)) - np.log(seen + SMOOTHING * alone)).astype(np.float32)


def _numbered(values: np.ndarray) -> np.ndarray:
    """Sorted values, each replaced by the number of smaller distinct ones."""
    return np.cumsum(np.diff(values, prepend=values[:1]) != 0)


def _borders(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last word of every text that has any."""
    filled = np.diff(words.rows) > 0
    return words.rows[:-1][filled], words.rows[1:][filled] - 1


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would be in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    near = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return near, known[near] == keys


def _pairs(words: Words) -> np.ndarray:
    """A hash of every word and the one before it."""
    word = words.hashes()
    before = np.concatenate([np.zeros(1, np.uint64), word])[:-1]
    before[_borders(words)[0]] = 0
    return mix(before * _BEFORE + word)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and where in it each distinct key starts."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each count by key."""
    order, at = _groups(keys)
    return keys[order[at]], *(np.add.reduceat(c[order], at) if len(at) else c for c in counts)


def _is_target(part: pa.Table, words: Words) -> np.ndarray:
    """For each word, 1 if its text is a target document."""
    return part["is_target"].to_numpy().astype(np.int64)[words.row_of_word()]


def _vocabulary(texts: DataFrame, shards: int) -> tuple[Vocabulary, np.ndarray]:
    """Counts all words and keeps the counts of the common ones.

    Also returns the sorted hashes of pairs that are common by those counts that exceed
    their share where they were made; they include all pairs of twice the common share.
    """

    sent_columns = ("keys", "pairs", *_COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def sent() -> pa.RecordBatch:
            key, *counts = _summed(*(np.concatenate(values) for values in zip(*held)))
            columns = {name: values.astype(np.uint32) for name, values in zip(_COUNTS, counts)}
            return _filled(packed((mix(key) % np.uint64(shards)).astype(np.int64), {"keys": key, **columns}), sent_columns)

        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part["text"], lower=True)
            if not len(words.starts):
                continue
            last = np.zeros(len(words.starts), np.int64)
            last[_borders(words)[1]] = 1
            chosen = _is_target(part, words)
            held.append(_summed(words.hashes(), np.ones_like(last), last, chosen, last * chosen))
            pair, times = _summed(_pairs(words), np.ones_like(last))
            often = times > max(1, COMMON_SHARE * len(last))
            pair, times = pair[often], times[often].astype(np.uint32)
            yield _filled(packed((pair % np.uint64(shards)).astype(np.int64), {"pairs": pair, "total": times}), sent_columns)
            if sum(len(key) for key, *_ in held) > HELD_WORDS:
                yield sent()
                held.clear()
        if held:
            yield sent()

    def add(block: pa.Table) -> pa.Table:
        words, pairs = block.filter(block["keys"].is_valid()), block.filter(block["pairs"].is_valid())
        key, *counts = _summed(
            unpacked(words, "keys", np.uint64), *(unpacked(words, name, np.uint32).astype(np.int64) for name in _COUNTS)
        )
        pair, times = _summed(unpacked(pairs, "pairs", np.uint64), unpacked(pairs, "total", np.uint32).astype(np.int64))
        none = np.zeros(len(pair), np.int64)
        columns = {name: np.concatenate(both) for name, both in zip(_COUNTS, zip(counts, (times, none, none, none)))}
        return pa.table({
            "hash": np.concatenate([key, pair]).view(np.int64),
            "is_pair": np.repeat([False, True], [len(key), len(pair)]),
            **columns,
        })

    schema = ", ".join(["hash long, is_pair boolean", *(f"{name} long" for name in _COUNTS)])
    counted = texts.mapInArrow(count, schema_of(*sent_columns)).groupBy("shard").applyInArrow(add, schema)
    counted = write_table(counted, "word-counts")
    distinct, *totals = counted.where("not is_pair").agg(F.count("*"), *(F.sum(name) for name in _COUNTS)).first()
    totals = np.array([value or 0 for value in totals], np.int64)
    # By their share of all words there can be no more than 2 ** 18 common words, nor pairs.
    common = counted.where(F.col("total") > float(COMMON_SHARE * totals[0])).toPandas()
    common["hash"] = common["hash"].to_numpy(np.int64).view(np.uint64)
    common = common.sort_values("hash")
    words = common[~common["is_pair"].astype(bool)]
    counts = words[list(_COUNTS)].to_numpy(np.int64).reshape(-1, 4).T
    return Vocabulary(words["hash"].to_numpy(np.uint64), counts, totals, distinct), common["hash"].to_numpy(np.uint64)[common["is_pair"].astype(bool)]


def _common_losses(texts: DataFrame, shared: Broadcast, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of common ``pairs``, and their losses under both models."""
    asked = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs = Vocabulary(*shared.value), asked.value
        for part in slices(batches, "text", SLICE_BYTES):
            words = Words(part["text"], lower=True)
            found = np.flatnonzero(_find(pairs, _pairs(words))[1])
            key = vocabulary.keys(words)[0][found] & ~np.uint64(1)
            key, times, good = _summed(key, np.ones(len(key), np.int64), _is_target(part, words)[found])
            yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "times": times, "good": good})

    counted = texts.mapInArrow(count, "key long, times long, good long").groupBy("key")
    counted = counted.agg(F.sum("times").alias("times"), F.sum("good").alias("good")).orderBy("key").toPandas()
    # Each pair has two keys, as it may end a text or not.
    key = np.repeat(counted["key"].to_numpy(np.int64).view(np.uint64), 2)
    key[1::2] |= np.uint64(1)
    times = np.zeros((2, len(key)), np.int64)
    times[:, ::2] = counted["times"], counted["good"]
    vocabulary = Vocabulary(*shared.value)
    return key, vocabulary.losses(key, times[0], 0), vocabulary.losses(key, times[1], 1)


def _least_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def _steps(value: pa.BinaryScalar, count: int) -> np.ndarray:
    """What ``_least_bytes`` packed as ``count`` numbers."""
    data = value.as_buffer()
    return np.frombuffer(data, f"u{data.size // count}").astype(np.int64)


def score_documents(docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Scores ``docs`` (doc_id, text) against those named in ``target_docs`` (doc_id).

    Returns doc_id, ``n_words``, the mean losses per word ``target_loss`` and
    ``background_loss``, and their ``difference``.  Texts without words, null ones
    too, have no losses.  Rows of equal id and text are scored as one document.  All
    target documents train the target model, and the whole corpus the background
    model; ids in ``target_docs`` that ``docs`` lacks, and null ones, are ignored.
    """
    target = write_table(id_masks(target_docs.select(F.col("doc_id").cast("long"))), "target-documents")
    texts = flagged(identified(docs.select("doc_id", "text")).drop("doc"), target, "doc_order", "is_target")
    shards = shard_count(docs, shard_bytes=SHARD_BYTES)
    vocabulary, pairs = _vocabulary(texts, shards)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary.hashes, vocabulary.counts, vocabulary.totals, vocabulary.distinct))
    common = context.broadcast(_common_losses(texts, shared, pairs))
    sums, answer = ("background", "target"), ("steps", *_TEXTS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*shared.value)
        pairs, *losses = common.value
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, "text", SLICE_BYTES), first):
            words = Words(part["text"], lower=True)
            (key, route), row = vocabulary.keys(words), words.row_of_word()
            near, known = _find(pairs, key)
            settled = np.zeros((2, part.num_rows))
            for k in range(2):
                settled[k] = np.where(np.diff(words.rows) > 0, vocabulary.start_loss(k), 0)
                if known.any():
                    settled[k] += np.bincount(row[known], losses[k][near[known]], part.num_rows)
            own = (part["doc_order"].to_numpy(), part["text_key"].to_numpy(), np.diff(words.rows), *settled)
            own = {name: values.astype(kind) for (name, kind), values in zip(_TEXTS.items(), own)}
            own = packed(np.full(part.num_rows, number % shards), own)
            yield _filled(own, ("keys", *answer)).append_column("slice", pa.array([number]))
            rest = np.flatnonzero(~known)
            if not len(rest):
                continue
            shard = (route[rest] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            rest, shard = rest[order], shard[order]
            # Within a shard, each word tells how many texts it lies after the word before.
            step = np.where(np.diff(shard, prepend=-1) != 0, row[rest], np.diff(row[rest], prepend=0))
            step = _least_bytes(2 * step + _is_target(part, words)[rest])
            rest = packed(shard, {"keys": key[rest], "steps": step})
            yield _filled(rest, ("keys", *answer)).append_column("slice", pa.array(np.full(rest.num_rows, number)))

    def weigh(block: pa.Table) -> pa.Table:
        own, block = block.filter(block["keys"].is_null()), block.filter(block["keys"].is_valid())
        own = own.select(["shard", *answer, "slice"])
        if not block.num_rows:
            return own
        key = unpacked(block, "keys", np.uint64)
        count = np.array([value.as_buffer().size // 8 for value in block["keys"]])
        step = np.concatenate([_steps(value, n) for value, n in zip(block["steps"], count)])
        order, at = _groups(key)
        times = np.diff(at, append=len(key))
        good = np.add.reduceat((step & 1)[order], at)
        place = np.empty(len(key), np.int64)
        place[order] = np.repeat(np.arange(len(at)), times)
        key = key[order[at]]
        new = step > 1
        new[np.cumsum(count) - count] = True
        first = np.flatnonzero(new)
        vocabulary = Vocabulary(*shared.value)
        losses = {
            name: np.add.reduceat(vocabulary.losses(key, seen, k)[place], first, dtype=np.float64)
            for k, (name, seen) in enumerate(zip(sums, (times, good)))
        }
        found = packed(np.repeat(np.arange(len(count)), count)[first], {"steps": _least_bytes(step[first] >> 1), **losses})
        found = pa.Table.from_batches([_filled(found, answer)]).append_column("slice", block["slice"])
        return pa.concat_tables([own, found])

    def gather(block: pa.Table) -> pa.Table:
        own = block.filter(block["docs"].is_valid())
        texts = {name: unpacked(own, name, kind).copy() for name, kind in _TEXTS.items()}
        found = block.filter(block["docs"].is_null())
        for steps, *losses in zip(*(found[name] for name in ("steps", *sums))):
            losses = [np.frombuffer(values.as_buffer(), np.float64) for values in losses]
            row = np.cumsum(_steps(steps, len(losses[0])))
            for name, values in zip(sums, losses):
                texts[name][row] += values
        return pa.table(texts)

    sent = texts.mapInArrow(ask, schema_of("keys", *answer) + ", slice long")
    weighed = sent.groupBy("shard").applyInArrow(weigh, schema_of(*answer) + ", slice long")
    by_text = weighed.groupBy("slice").applyInArrow(gather, "docs long, texts int, words long, background double, target double")
    by_doc = by_text.groupBy("docs", "texts").agg(*(F.sum(name).alias(name) for name in ("words", "background", "target")))
    mean = {name: F.when(F.col("words") > 0, F.col(name) / F.col("words")) for name in ("target", "background")}
    return by_doc.select(
        F.when(F.col("docs") < LAST_ID, F.col("docs")).alias("doc_id"),
        F.col("words").alias("n_words"),
        mean["target"].alias("target_loss"),
        mean["background"].alias("background_loss"),
        (mean["target"] - mean["background"]).alias("difference"),
    )


def _filled(batch: pa.RecordBatch, names: tuple[str, ...]) -> pa.RecordBatch:
    """``batch`` with nulls for those packed columns that it lacks."""
    columns = [batch[name] if name in batch.schema.names else pa.nulls(batch.num_rows, pa.binary()) for name in names]
    return pa.RecordBatch.from_arrays([batch["shard"], *columns], ["shard", *names])
