"""Witnesses of a Merkle manifest against trees built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lexigram.llm import merkle_manifest
from lexigram.llm.merkle_manifest import build_manifest, folded_root, row_hash, witness_hash


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expected_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's hashes to the left and right on every level."""
    witnesses, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    witnesses[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [digest("".join(nodes[run[0] : run[-1] + 1])) for run in runs]
    return nodes[0], witnesses


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_witnesses_match_trees_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 8**levels)
    sizes = {None: 1, "": 2, "de": 8, "en": 601, "fr": 9, "é": 65, "z1": 1, "z2": 1, "z3": 64, "z4": 3}
    rows = [(k * 1000 + i, lang, f"text {i}" if i % 5 else None, "mine") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, Root string").repartition(7)
    leaves = docs.withColumn("leaf", row_hash(F.col("doc_id"), F.col("lang"), F.col("text")))
    manifest = build_manifest(leaves)
    assert manifest.columns == ["doc_id", "lang", "text", "root", "leaf", "subroot", "witness"]
    found = {r.doc_id: r for r in manifest.select("*", witness_hash().alias("proof"), folded_root(F.col("leaf")).alias("folded")).collect()}

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {lang: [row for row in rows if row[1] == lang] for lang in sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))}
    trees = {lang: expected_tree([digest("".join(map(value, row[:3]))) for row in group]) for lang, group in groups.items()}
    root, above = expected_tree([subroot for subroot, _ in trees.values()])
    for (lang, group), upper in zip(groups.items(), above):
        for row, own in zip(group, trees[lang][1]):
            got, steps = found[row[0]], own + upper
            assert [tuple(step) for step in got.witness] == steps
            assert (got.leaf, got.subroot, got.root, got.folded) == (digest("".join(map(value, row[:3]))), trees[lang][0], root, root)
            assert got.proof == digest("".join(left + right for left, right in steps))


def test_changed_rows_are_noticed_and_odd_tables_work(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, None, None), (None, "en", None)]
    leaves = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("leaf", row_hash(F.col("text")))
    manifest = build_manifest(leaves)
    roots = manifest.select(folded_root(F.col("leaf")).alias("true"), folded_root(row_hash(F.lit("other"))).alias("other"), "root").collect()
    assert len(roots) == 5 and len({r.root for r in roots}) == 1
    assert all(r.true == r.root != r.other for r in roots)
    assert build_manifest(leaves.where(F.lit(False))).count() == 0
    # A single row is its own tree.
    alone = build_manifest(leaves.where("text = 'b'")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.witness == []
