"""Plan shape: no Python in the hot path, no cartesian products, windows keyed,
filters and column pruning reaching the scans."""

from __future__ import annotations

from lexigram.operators import decades as D
from lexigram.operators import model as M
from lexigram.operators.counts import corpus_total
from lexigram.operators.model import trigram_features
from lexigram.plans import decade_flow, text_flows
from lexigram.plans.model_flow import corpus_count_tables, corpus_model

PYTHON_OR_CARTESIAN = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_plan_is_jvm_only_and_has_no_cartesian_product(spark, small_tables):
    text = plan(corpus_model(spark, small_tables))
    for bad in PYTHON_OR_CARTESIAN:
        assert bad not in text
    assert "Window [row_number()" in text


def test_model_window_is_keyed_by_context(spark, small_tables):
    df = corpus_model(spark, small_tables)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    window_lines = [line for line in text.splitlines() if "Window [row_number()" in line]
    assert window_lines and all("], [w1#" in line for line in window_lines)


def test_corpus_total_is_a_scalar_subquery(spark, small_tables):
    uni, bi, tri = corpus_count_tables(spark, small_tables)
    assert "Subquery" in plan(M.trigram_model(uni, bi, tri))


def test_decade_statistics_use_aggregates_not_decade_windows(spark, small_tables):
    stats = D.decade_bigram_stats(decade_flow.corpus_pairs(spark, small_tables))
    text = plan(stats)
    for bad in PYTHON_OR_CARTESIAN:
        assert bad not in text
    assert "Window" not in text


def test_trigrams_are_never_shuffled_on_one_word(spark):
    counts = [spark.createDataFrame([], ", ".join([*(f"w{k + 1} string" for k in range(n)), "cnt bigint"])) for n in (1, 2, 3)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = trigram_features(counts[2], counts[1], counts[0], corpus_total(counts[0]))
        joins = [line for line in features._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Trigrams take part in the outer two joins, each on two words.
    assert len(joins) <= 4
    assert all(line.count(" = ") == 2 for line in joins[:2])


def test_top_collocations_limit_each_task_before_the_shuffle(spark, small_tables):
    df = decade_flow.top_collocations_by_decade_job(spark, small_tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_model_of_texts_is_stored_with_its_ranks(spark):
    texts = spark.createDataFrame([("a b c a b d",)], "text string")
    model = text_flows._model_from_texts(texts)
    assert "Exchange" not in plan(model) and "Window" not in plan(model)
    assert {(r.w1, r.w2, r.w3, r["rank"]) for r in model.collect()} >= {("a", "b", "c", 1), ("a", "b", "d", 2)}
