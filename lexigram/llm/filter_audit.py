"""How document filters interact: what each one removes, whichever order they run in.

Every document gets a bit for each filter that it fails.  Documents with equal bits
are alike to any order of filters, so their counts per part of the corpus are all
that the audit looks at.  A recursive query then extends filter prefixes by one
unused filter at a time; each level works out that step's figures from the counts
and the bits of the filters already applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigram.llm.columns import row_order
from lexigram.plans.common import write_table

WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The condition under which a document fails each filter, over its measures.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
    "E": "repeats",
}


def measured(docs: DataFrame) -> DataFrame:
    """doc_order, part, digest and the measures of every document, without its text.

    A null text counts as empty, and a null ``lang`` as the part ''.
    """
    texts = docs.select(
        row_order().alias("doc_order"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
    return words.select(
        "doc_order",
        "doc_id",
        "part",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("n_chars"),
        (F.length("text") - F.length(F.translate("text", CAPITALS, ""))).alias("n_capitals"),
        F.col("text").rlike(r"[#$%&*|]").alias("has_symbols"),
    )


def with_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``repeats``: whether a document with a smaller id has the same text.

    The join key includes the id, so however many copies a text has, they spread
    over all tasks.
    """
    firsts = rows.groupBy("digest").agg(F.min("doc_order").alias("doc_order"))
    firsts = firsts.withColumn("first", F.lit(True))
    return rows.join(firsts, ["digest", "doc_order"], "left").withColumn("repeats", F.col("first").isNull())


def failure_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """One row per part with ``cells``: documents, good and toxic ones for each set of failed filters.

    Bit k of a cell's ``mask`` stands for the k-th filter.  A document is good if
    ``labels`` (doc_id, quality, toxic) gives it quality 1, toxic if it gives toxic 1.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic")
    )
    rows = with_repeats(write_table(measured(docs), "filter-measures")).join(marked, "doc_id", "left")
    mask = sum(F.expr(f"if({condition}, {1 << bit}, 0)") for bit, condition in enumerate(filters.values()))
    cells = rows.groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def _total(field: str, condition: str) -> str:
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (total, x) -> total + x.{field})"


FAILS, REMOVED_EARLIER = "x.mask & next.bit != 0", "x.mask & applied != 0"
REMOVED = f"{FAILS} AND NOT {REMOVED_EARLIER}"

# {cells}: the failure cells; {names}: the letters of all filters, in the order of their bits.
PREFIXES_SQL = f"""
WITH RECURSIVE prefixes AS (
    SELECT part, '' AS filter_order, 0 AS applied, CAST(array() AS array<struct<
        kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint
    >>) AS steps
    FROM {{cells}}
    UNION ALL
    SELECT
        c.part,
        concat(filter_order, next.name),
        applied | next.bit,
        concat(steps, array(struct(
            {_total("docs", "x.mask & (applied | next.bit) = 0")} AS kept,
            {_total("docs", REMOVED)} AS removed,
            {_total("docs", f"{FAILS} AND {REMOVED_EARLIER}")} AS redundant,
            {_total("docs", "x.mask = next.bit")} AS unique_fails,
            {_total("good", REMOVED)} AS good_lost,
            {_total("toxic", REMOVED)} AS toxic_lost
        )))
    FROM (
        SELECT *, explode(filter(
            transform(split({{names}}, ''), (name, k) -> struct(name, shiftleft(1, k) AS bit)),
            letter -> letter.bit & applied = 0
        )) AS next
        FROM prefixes
    ) AS p
    JOIN {{cells}} AS c ON p.part = c.part
)
SELECT part, filter_order, posexplode(steps) AS (at, figures)
FROM prefixes
WHERE length(filter_order) = length({{names}})
LIMIT ALL
"""


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """What each filter does at each step of every possible order, per part of the corpus.

    ``docs`` needs doc_id, lang and text, ``labels`` doc_id, quality and toxic; other
    columns are ignored.  ``filters`` maps one-letter names to conditions over the
    columns of ``with_repeats``.  Returns part, filter_order, step (from 1) and, among
    the documents of the part:

    - kept, removed: left after this step, and dropped by it
    - redundant: failing this step's filter, but dropped earlier
    - unique_fails: failing this filter only
    - good_lost, toxic_lost: good and toxic documents among the removed
    - shapley: what this filter removes, summed over all orders

    Rows that share id and text don't repeat each other; rows without an id come after
    all others.  No documents give no rows.
    """
    cells = write_table(failure_cells(docs, labels, filters), "filter-cells")
    steps = docs.sparkSession.sql(PREFIXES_SQL, cells=cells, names="".join(filters))
    name = F.expr("substring(filter_order, at + 1, 1)").alias("name")
    steps = steps.select("part", "filter_order", (F.col("at") + 1).alias("step"), name, "figures.*")
    per_filter = steps.groupBy("part", "name").agg(F.sum("removed").alias("shapley"))
    return steps.join(per_filter, ["part", "name"]).drop("name")
