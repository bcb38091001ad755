"""Line, passage and near-duplicate removal against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from lexigram.llm import ngram_jaccard, substring_dedup
from lexigram.llm.line_dedup import drop_repeated_lines
from lexigram.llm.ngram_jaccard import similar_documents
from lexigram.llm.substring_dedup import PassageIndex, drop_repeated_passages

SPACE = " \t\n\v\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, edited copies, shared passages, odd and very long texts."""
    draw = random.Random(5)
    fresh = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    base, passage = fresh(120), fresh(20)
    rows = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One  TWO", 5: "x" * 50_000, 6: "é" * 9, 7: "É" * 12 + "\nend"}
    for k in range(10, 40):
        edited = list(base)
        for _ in range(draw.randrange(6)):
            edited[draw.randrange(len(edited))] = draw.choice(fresh(1))
        rows[k] = " ".join(edited)
    for k in range(40, 60):
        own = fresh(60)
        rows[k] = " ".join(own[:30] + passage + own[30:]) + "\n  A common Line here \nlast " + str(k)
    rows[60] = rows[45]
    rows[61] = " ".join(fresh(5000))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column that clashes with what the operators add.
    rows = [(k, text, "mine") for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string").repartition(5)


def test_repeated_lines(docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    first = {}
    for k, text in sorted(texts.items()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), k)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == k]
        assert (got[k].text, got[k].n_lines, got[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[k].n_words == "mine"


def _longest_match(windows, doc, at):
    """By comparing with every earlier document, window by window."""
    best = 0
    for other in np.flatnonzero(doc < doc[at]):
        length = 0
        while (
            max(at, other) + length < len(doc)
            and doc[at + length] == doc[at]
            and doc[other + length] == doc[other]
            and windows[at + length] == windows[other + length]
        ):
            length += 1
        best = max(best, length)
    return best


@pytest.mark.parametrize("kinds", [1, 2, 3, 6, 30])
def test_factors_are_the_longest_matches(kinds):
    rng = np.random.default_rng(kinds)
    for size in range(60):
        windows = rng.integers(0, kinds, size).astype(np.uint64)
        doc = np.sort(rng.integers(0, 5, size))
        expected, at = [], 0
        while at < size:
            length = _longest_match(windows, doc, at)
            if length:
                expected.append((at, length))
            at += max(length, 1)
        first, length, source = PassageIndex(windows, doc, doc).factors()
        assert sorted(zip(first, length)) == expected
        assert (source < doc[first]).all()


@pytest.mark.parametrize("common_from", [substring_dedup.COMMON_WINDOWS, 1])
def test_repeated_passages(docs, texts, common_from, monkeypatch):
    """Also where every window counts as common, so that each is looked up on its own."""
    monkeypatch.setattr(substring_dedup, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(substring_dedup, "COMMON_WINDOWS", common_from)
    first = {}
    for k, text in sorted(texts.items()):
        w = words(text)
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), k)
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    for k, text in texts.items():
        w = words(text)
        gone = {at + i for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < k for i in range(13)}
        assert words(got[k].text) == [word for i, word in enumerate(w) if i not in gone]
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))


def test_similar_documents(docs, texts):
    sets = {}
    for k, text in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[at : at + 5]) for at in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in texts}


def test_sets_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    stored = {}
    write = ngram_jaccard.write_table

    def kept(df, name):
        stored[name] = write(df, name)
        return stored[name]

    monkeypatch.setattr(ngram_jaccard, "write_table", kept)
    monkeypatch.setattr(ngram_jaccard, "GROUP_SETS", 4)
    # Made-up texts: 82 of 100 shingles are the same, too few for a link.
    passage = " ".join(f"p{k}" for k in range(86))
    rows = [(doc, passage + "".join(f" d{doc}w{k}" for k in range(18))) for doc in range(60)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert all(r.component_id == r.doc_id and r.n_shingles == 100 for r in got)
    assert stored["shingle-sets"].count() == 60
    assert stored["open-groups"].count() == 0


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_passages, similar_documents])
def test_empty_table_and_repeated_rows(spark, operator):
    schema = "doc_id bigint, text string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    line = "the very same made-up line " * 4
    rows = [(1, line), (1, line), (None, line), (2, None)]
    assert operator(spark.createDataFrame(rows, schema)).count() == 4
