"""The filter audit against running every order of the filters."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from lexigram.llm.filter_audit import audit_filters

DOCS = "doc_id bigint, lang string, text string, part string"
LABELS = "doc_id bigint, quality int, toxic int"


def brute_force(docs, labels):
    good = {doc for doc, quality, _ in labels if quality == 1 and doc is not None}
    toxic = {doc for doc, _, value in labels if value == 1 and doc is not None}
    last = 1 << 63
    failing = []
    for doc_id, lang, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((other or "") == text and (last if o is None else o) < (last if doc_id is None else doc_id) for o, _, other, _ in docs)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier,
        }
        failing.append((lang or "", doc_id, {name for name, failed in fails.items() if failed}))
    expected, shapley = {}, Counter()
    for part in {lang for lang, _, _ in failing}:
        for order in permutations("ABCDE"):
            left = [(doc_id, fails) for lang, doc_id, fails in failing if lang == part]
            everything = left
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, fails in left if name in fails]
                left = [(doc_id, fails) for doc_id, fails in left if name not in fails]
                shapley[part, name] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in fails for _, fails in everything) - len(removed),
                    sum(fails == {name} for _, fails in everything), sum(d in good for d in removed), sum(d in toxic for d in removed),
                )
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_every_order_matches_brute_force(spark):
    draw = random.Random(1)
    words = ["a", "B", "c d", "#", "é", "long", "\n", "CAPS", *map(str, range(300))]
    # Made-up texts: some repeat, some have no words or no language.
    texts = [None, "", " \n", "*", *(" ".join(draw.choices(words, k=draw.choice([5, 150, 250, 600]))) for _ in range(40))]
    docs = [(k, draw.choice(["en", "de", "", None]), draw.choice(texts), "mine") for k in range(120)]
    docs += [docs[7], docs[8], (None, "en", texts[9], None), (None, "en", texts[9], None)]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1])) for k in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, LABELS))
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    ).collect()}
    assert rows == brute_force(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).where(F.lit(True)).count() == 0
