"""Equivalent SQL (DuckDB dialect) for the prose jobs (pages and documents).

N-grams are formed with ``lead()`` over token positions, which states the
"consecutive tokens within one text" rule directly.
"""

from lexigram.plans.corpus_jobs_sql import RECORDS_CTE
from lexigram.plans.decade_flow_sql import stats_ctes
from lexigram.plans.model_flow_sql import BACKOFF_MODEL_CTE, MODEL_CTE, model_ctes


def grams_cte(source: str, id_col: str, year_expr: str) -> str:
    """``records`` (gram_order, ngram, year, match_count) of a text table."""
    return rf"""
WITH tok AS (
  SELECT {id_col} AS tid, year, unnest(t) AS word, unnest(range(len(t))) AS pos
  FROM (SELECT {id_col}, {year_expr} AS year,
               regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS t FROM {source})
), ahead AS (
  SELECT year, word AS a, lead(word, 1) OVER win AS b, lead(word, 2) OVER win AS c
  FROM tok WINDOW win AS (PARTITION BY tid ORDER BY pos)
), grams AS (
  SELECT year, 1 AS gram_order, a AS ngram FROM ahead
  UNION ALL SELECT year, 2, a || ' ' || b FROM ahead WHERE b IS NOT NULL
  UNION ALL SELECT year, 3, a || ' ' || b || ' ' || c FROM ahead WHERE c IS NOT NULL
), records AS (
  SELECT gram_order, ngram, year, count(*) AS match_count FROM grams GROUP BY ALL
)"""


PAGES_SOURCE = ("(SELECT p.page_id, p.text, b.pub_year FROM book_pages p "
                "JOIN books b ON b.book_id = p.book_id WHERE b.pub_year IS NOT NULL)")
PAGE_RECORDS_CTE = grams_cte(PAGES_SOURCE, "page_id", "pub_year")
DOCUMENT_RECORDS_CTE = grams_cte("documents", "doc_id", "CAST(1950 + doc_id % 60 AS INTEGER)")

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM book_pages)
GROUP BY ALL"""

DOCUMENTS_WORD_COUNT_SQL = WORD_COUNT_SQL.replace("book_pages", "documents")

PAGE_RECORDS_SQL = PAGE_RECORDS_CTE + "\nSELECT gram_order, ngram, year, match_count FROM records"

DOCUMENTS_RECORDS_SQL = DOCUMENT_RECORDS_CTE + "\nSELECT ngram, year, match_count FROM records"

TRIGRAM_MODEL_FROM_PAGES_SQL = (
    PAGE_RECORDS_CTE + model_ctes("w2") + "\nSELECT w1, w2, w3, probability, rank FROM model"
)

DOCUMENTS_TRIGRAM_MODEL_SQL = DOCUMENT_RECORDS_CTE + model_ctes("w2") + r""", rounded AS (
  SELECT w1, w2, w3, round(probability, 9) AS probability FROM probs
)
SELECT w1, w2, w3, probability,
       row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3)::INTEGER AS rank
FROM rounded"""

DECADE_STATS_FROM_PAGES_SQL = PAGE_RECORDS_CTE + stats_ctes() + r"""
SELECT decade, w1, w2, pair_count, left_count, right_count, decade_total FROM stats"""

DOCUMENTS_DECADE_STATS_SQL = DOCUMENT_RECORDS_CTE + stats_ctes() + r"""
SELECT decade, w1, w2, pair_count, left_count, right_count, decade_total FROM stats"""

PAGE_TRIGRAMS_CTE = r""", ptok AS (
  SELECT page_id, unnest(t) AS word, unnest(range(len(t))) AS pos
  FROM (SELECT page_id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS t FROM book_pages)
), pahead AS (
  SELECT word AS w1, lead(word, 1) OVER win AS w2, lead(word, 2) OVER win AS w3
  FROM ptok WINDOW win AS (PARTITION BY page_id ORDER BY pos)
), occ AS (
  SELECT w1, w2, w3, count(*) AS n FROM pahead WHERE w3 IS NOT NULL GROUP BY ALL
)"""

MODEL_PERPLEXITY_SQL = RECORDS_CTE + model_ctes("w2") + PAGE_TRIGRAMS_CTE + r""", j AS (
  SELECT o.n, m.probability FROM occ o
  LEFT JOIN model m ON m.w1 = o.w1 AND m.w2 = o.w2 AND m.w3 = o.w3
), agg AS (
  SELECT coalesce(sum(n), 0)::BIGINT AS occurrences,
         coalesce(sum(n) FILTER (WHERE probability IS NOT NULL), 0)::BIGINT AS covered,
         sum(n * ln(probability)) FILTER (WHERE probability IS NOT NULL) AS log_sum
  FROM j
)
SELECT occurrences, covered, covered / occurrences AS coverage,
       CASE WHEN covered > 0 THEN exp(-log_sum / covered) END AS perplexity
FROM agg"""

NEXT_WORD_ACCURACY_SQL = RECORDS_CTE + model_ctes("w2") + PAGE_TRIGRAMS_CTE + r""", ctx AS (
  SELECT DISTINCT w1, w2 FROM model
), j AS (
  SELECT o.n, c.w1 IS NOT NULL AS known, m.rank FROM occ o
  LEFT JOIN ctx c ON c.w1 = o.w1 AND c.w2 = o.w2
  LEFT JOIN model m ON m.w1 = o.w1 AND m.w2 = o.w2 AND m.w3 = o.w3
)
SELECT coalesce(sum(n), 0)::BIGINT AS occurrences,
       coalesce(sum(n) FILTER (WHERE known), 0)::BIGINT AS known_context,
       coalesce(sum(n) FILTER (WHERE rank = 1), 0)::BIGINT AS hits_at_1,
       coalesce(sum(n) FILTER (WHERE rank <= 3), 0)::BIGINT AS hits_at_3
FROM j"""

BOOK_DATING_SQL = RECORDS_CTE + r""", dw AS (
  SELECT (year // 10)::INTEGER AS decade, ngram AS word, sum(match_count) AS c
  FROM records WHERE gram_order = 1 AND year IS NOT NULL AND match_count > 0 GROUP BY ALL
), tok AS (
  SELECT book_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')) AS word FROM book_pages
), used AS (
  SELECT book_id, word, count(*) AS n FROM tok WHERE word IN (SELECT word FROM dw) GROUP BY ALL
), decade_sizes AS (
  SELECT decade, sum(c) AS size FROM dw GROUP BY ALL
), word_shares AS (
  SELECT word, sum(c) / (SELECT sum(c) FROM dw) AS p FROM dw GROUP BY ALL
), scores AS (
  SELECT book_id, d.decade, sum(n)::BIGINT AS tokens,
         sum(n * ln(0.9 * coalesce(c, 0) / size / p + 0.1)) / sum(n) AS score
  FROM used CROSS JOIN decade_sizes d JOIN word_shares USING (word)
  LEFT JOIN dw ON dw.word = used.word AND dw.decade = d.decade GROUP BY ALL
), best AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, decade) = 1
)
SELECT b.book_id, pub_year, coalesce(tokens, 0) AS tokens, decade, score
FROM books b LEFT JOIN best ON best.book_id = b.book_id"""

BACKOFF_PERPLEXITY_SQL = BACKOFF_MODEL_CTE + PAGE_TRIGRAMS_CTE + r""", scored AS (
  SELECT n, coalesce(m3.probability, coalesce(h2.backoff, 1) * coalesce(m2.probability, coalesce(h1.backoff, 1) * m1.probability)) AS p
  FROM occ o
  LEFT JOIN backoff_model m3 ON m3.gram_order = 3 AND m3.w1 = o.w1 AND m3.w2 = o.w2 AND m3.w3 = o.w3
  LEFT JOIN backoff_model m2 ON m2.gram_order = 2 AND m2.w1 = o.w2 AND m2.w2 = o.w3
  LEFT JOIN backoff_model m1 ON m1.gram_order = 1 AND m1.w1 = o.w3
  LEFT JOIN (SELECT DISTINCT w1, w2, backoff FROM backoff_model WHERE gram_order = 3) h2 ON h2.w1 = o.w1 AND h2.w2 = o.w2
  LEFT JOIN (SELECT DISTINCT w1, backoff FROM backoff_model WHERE gram_order = 2) h1 ON h1.w1 = o.w2
)
SELECT coalesce(sum(n), 0)::BIGINT AS occurrences, coalesce(sum(n) FILTER (WHERE p IS NOT NULL), 0)::BIGINT AS covered,
       covered / occurrences AS coverage, CASE WHEN covered > 0 THEN exp(-sum(n * ln(p)) / covered) END AS perplexity
FROM scored"""


def one_edit(a: str, b: str) -> str:
    """Condition that two words differ by one code point inserted, deleted or replaced."""
    def shorter(w: str) -> str:
        return f"[substring({w}, 1, i - 1) || substring({w}, i + 1) FOR i IN range(1, length({w}) + 1)]"

    return (
        f"(length({a}) = length({b}) AND len([i FOR i IN range(1, length({a}) + 1)"
        f" IF substring({a}, i, 1) <> substring({b}, i, 1)]) = 1"
        f" OR list_contains({shorter(a)}, {b}) OR list_contains({shorter(b)}, {a}))"
    )


LOOKUP_CORRECTIONS_SQL = MODEL_CTE + r""", probes AS (
  SELECT probe_id, w[1] AS w1, w[2] AS w2
  FROM (SELECT DISTINCT probe_id, regexp_split_to_array(regexp_replace(context, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS w
        FROM next_word_probes WHERE context IS NOT NULL)
  WHERE len(w) = 2 AND w[1] <> ''
)""" + f""", contexts AS (
  SELECT m.w1 AS x1, m.w2 AS x2, w3 AS next_word, cnt AS context_count
  FROM model m JOIN bi ON bi.w1 = m.w1 AND bi.w2 = m.w2 WHERE rank = 1
), unanswered AS (
  SELECT * FROM probes p WHERE NOT EXISTS (FROM contexts WHERE x1 = p.w1 AND x2 = p.w2)
), candidates AS (
  SELECT * FROM unanswered JOIN contexts ON x1 = w1 AND {one_edit("x2", "w2")}
  UNION ALL SELECT * FROM unanswered JOIN contexts ON x2 = w2 AND {one_edit("x1", "w1")}
)
SELECT probe_id, w1, w2, x1, x2, context_count, next_word FROM candidates
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY context_count DESC, x1, x2) = 1"""
