"""Quality verdicts, target likeness and vector search."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from lexigram.llm import lm_scoring, vector_topk
from lexigram.llm.lm_scoring import score_documents
from lexigram.llm.quality_rules import judge_quality
from lexigram.llm.vector_topk import nearest


def test_measures_and_verdict(spark):
    plain = " ".join(f"word{k}" for k in range(60))
    # Made-up texts, one for each way to fail.
    rows = [(1, plain), (2, None), (3, ""), (4, "a b c a b c"), (5, plain.replace(" ", "### ")), (6, plain.upper()),
            (7, "same line\n" * 2 + "\n" + plain)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {k: r.kept for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: True}
    assert (got[4].n_words, got[4].word_chars, got[4].n_repeat_words, got[4].base_failed) == (6, 6, 6, True)
    assert (got[5].n_symbols, got[7].n_dup_lines, got[2].n_words) == (59 * 3, 1, 0)
    assert judge_quality(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_capitals_are_weighed_against_letters_of_all_scripts(spark):
    # Made-up texts in scripts with and without capitals, each with a Latin acronym.
    texts = [" ".join(f"{word}{k}" for k in range(60)) + " USB" for word in ("слово", "λέξη", "מילה", "語語語", "𠀀𠀀𠀀", "été")]
    rows = list(enumerate([*texts, *(text.upper() for text in texts)]))
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[k] for k in range(12)] == [True] * 6 + [False, False, True, True, True, False]


def test_scores_tell_held_out_documents_apart(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scores = score_documents(docs, labels.where("quality = 1 and doc_id % 2 = 0"))
    assert scores.count() == docs.count()
    held_out = scores.join(labels, "doc_id").where("doc_id % 2 = 1").toPandas().dropna()
    good, bad = (held_out[held_out.quality == q].difference.to_numpy() for q in (1, 0))
    assert (good[:, None] < bad[None, :]).mean() > 0.9


def test_scores_of_odd_tables(spark):
    schema = "doc_id bigint, text string"
    target = spark.createDataFrame([(1,)], "doc_id bigint")
    assert score_documents(spark.createDataFrame([], schema), target).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], schema)
    got = {r.doc_id: (r.n_words, r.difference is None) for r in score_documents(rows, target).collect()}
    assert got == {1: (2, False), 2: (0, True), 3: (0, True)}


def test_scores_do_not_depend_on_how_target_ids_travel(spark):
    rows = [(k, f"common words and w{k % 7} then x{k % 3}") for k in range(50)]
    docs = spark.createDataFrame([*rows, (None, "common words")], "doc_id bigint, text string")
    target = spark.createDataFrame([(k,) for k in (*range(0, 50, 3), 3, None, 999)], "doc_id bigint")

    def scores():
        return {r.doc_id: (r.n_words, round(r.difference, 5)) for r in score_documents(docs, target).collect()}

    sent = scores()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert scores() == sent
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(sent) == 51


def test_texts_stay_in_place_for_many_target_ids(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "concat('common words and w', id) as text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Less than a list of the ids takes.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        scores = score_documents(docs, spark.range(200_000).selectExpr("id * 2 as doc_id"))
        plan = scores._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("share", [lm_scoring.COMMON_SHARE, 2.0**-9, 1.0])
def test_every_word_counts_however_rare(spark, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", share)
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 1 << 18)
    # Made-up texts: 70,000 words that occur three times, and rarer ones on the topic.
    fill = [" ".join(f"w{k}" for k in range(at, at + 1000)) for at in range(0, 70000, 1000)] * 3
    texts = [*fill, "the reef and the coral", "the coral and the reef", "the lathe and the chuck", "the", *["and the"] * 500]
    target = {len(fill), 5}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: r for r in score_documents(docs, spark.createDataFrame([(k,) for k in target], "doc_id bigint")).collect()}
    assert len(got) == len(texts)

    distinct = len({word for text in texts for word in text.split()})
    for name, chosen in (("background_loss", range(len(texts))), ("target_loss", target)):
        words, contexts, pairs = Counter(), Counter(), Counter()
        for k in chosen:
            own = texts[k].split()
            words.update(own)
            contexts.update([None, *own[:-1]])
            pairs.update(zip([None, *own], own))
        total = words.total() + distinct
        for k, text in enumerate(texts):
            own = text.split()
            chances = [
                (pairs[before, word] + 50 * (words[word] + 1) / total) / (contexts[before] + 50)
                for before, word in zip([None, *own], own)
            ]
            assert got[k][name] == pytest.approx(-np.log(chances).mean(), abs=1e-4)
    assert got[len(fill) + 1].difference < got[len(fill) + 2].difference


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {k: draw.normal(size=6).round(1).tolist() for k in range(300)}
    vectors[7] = vectors[8] = vectors[9]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, []), (1004, [float("inf")] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").repartition(4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(df, df.where("vec_id % 50 = 0"), 5).collect()}
    whole = {k: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for k, v in vectors.items()}
    for query in range(0, 300, 50):
        best = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        assert [got[query, rank + 1] for rank in range(5)] == [(k, -score) for score, k in best]
    assert len(got) == 30
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_nearest_vectors_send_each_vector_to_one_task_once(spark, monkeypatch):
    sent = spark.sparkContext.accumulator(0)
    built = vector_topk.BitSlices.__init__

    def counted(self, ids, values):
        sent.add(len(ids))
        built(self, ids, values)

    monkeypatch.setattr(vector_topk.BitSlices, "__init__", counted)
    monkeypatch.setattr(vector_topk, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(2)
    df = spark.createDataFrame([(k, draw.normal(size=4).tolist()) for k in range(3000)], "vec_id bigint, embedding array<float>")
    plan = nearest(df, df, 1)
    assert plan.count() == 3000
    assert sent.value == 3000
