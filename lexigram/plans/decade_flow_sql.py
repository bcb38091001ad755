"""Equivalent SQL (DuckDB dialect) for the decade flow.

Complete queries over the corpus tables registered under their own names,
used as test oracles.  :func:`stats_ctes` builds ``pairs`` and ``stats`` on
top of any CTE chain defining ``records``.
"""

from lexigram.plans.corpus_jobs_sql import RECORDS_CTE


def stats_ctes() -> str:
    return r""", pairs AS (
  SELECT (year // 10)::INTEGER AS decade, s[1] AS w1, s[2] AS w2, sum(match_count)::BIGINT AS pair_count
  FROM (SELECT *, string_split(ngram, ' ') AS s FROM records WHERE gram_order = 2 AND year IS NOT NULL)
  GROUP BY ALL
), stats AS (
  SELECT *, (sum(pair_count) OVER (PARTITION BY decade, w1))::BIGINT AS left_count,
            (sum(pair_count) OVER (PARTITION BY decade, w2))::BIGINT AS right_count,
            (sum(pair_count) OVER (PARTITION BY decade))::BIGINT AS decade_total
  FROM pairs
)"""


STATS_CTE = RECORDS_CTE + stats_ctes()

DECADE_PAIR_COUNTS_SQL = STATS_CTE + "\nSELECT decade, w1, w2, pair_count FROM pairs"

LEFT_COUNTS_SQL = STATS_CTE + "\nSELECT decade, w1, sum(pair_count)::BIGINT AS left_count FROM pairs GROUP BY ALL"

RIGHT_COUNTS_SQL = STATS_CTE + "\nSELECT decade, w2, sum(pair_count)::BIGINT AS right_count FROM pairs GROUP BY ALL"

DECADE_TOTALS_SQL = STATS_CTE + "\nSELECT decade, sum(pair_count)::BIGINT AS decade_total FROM pairs GROUP BY ALL"

DECADES_SQL = STATS_CTE + "\nSELECT DISTINCT decade FROM pairs"

DECADE_BIGRAM_STATS_SQL = STATS_CTE + r"""
SELECT decade, w1, w2, pair_count, left_count, right_count, decade_total FROM stats"""

DECADE_CUBE_SQL = STATS_CTE + r"""
SELECT decade, w1, w2, 'pair' AS level, pair_count AS cnt FROM pairs
UNION ALL SELECT decade, w1, NULL, 'left', sum(pair_count)::BIGINT FROM pairs GROUP BY decade, w1
UNION ALL SELECT decade, NULL, w2, 'right', sum(pair_count)::BIGINT FROM pairs GROUP BY decade, w2
UNION ALL SELECT decade, NULL, NULL, 'decade', sum(pair_count)::BIGINT FROM pairs GROUP BY decade"""

DECADE_STATS_LONG_SQL = STATS_CTE + r"""
SELECT decade, w1, w2, 'pair' AS stat, pair_count AS value FROM stats
UNION ALL SELECT decade, w1, w2, 'left', left_count FROM stats
UNION ALL SELECT decade, w1, w2, 'right', right_count FROM stats
UNION ALL SELECT DISTINCT decade, NULL, NULL, 'total', decade_total FROM stats"""

WORD_BIGRAM_INDEX_SQL = STATS_CTE + r"""
SELECT decade, w1 AS word, 1 AS position, w1, w2 FROM pairs
UNION ALL SELECT decade, w2, 2, w1, w2 FROM pairs"""

DECADE_PMI_SQL = STATS_CTE + r"""
SELECT decade, w1, w2, pair_count,
       ln(pair_count::DOUBLE * decade_total / (left_count::DOUBLE * right_count)) AS pmi,
       CASE WHEN pair_count <> decade_total THEN
         ln(pair_count::DOUBLE * decade_total / (left_count::DOUBLE * right_count))
         / -ln(pair_count::DOUBLE / decade_total) END AS npmi
FROM stats WHERE pair_count > 0"""

TOP_COLLOCATIONS_BY_DECADE_SQL = STATS_CTE + r""", scored AS (
  SELECT decade, w1, w2, pair_count,
         ln(pair_count::DOUBLE * decade_total / (left_count::DOUBLE * right_count)) AS pmi,
         ln(pair_count::DOUBLE * decade_total / (left_count::DOUBLE * right_count))
           / -ln(pair_count::DOUBLE / decade_total) AS npmi
  FROM stats WHERE pair_count >= 5 AND pair_count <> decade_total
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, pair_count DESC, w1, w2) AS rank
  FROM scored
)
SELECT decade, rank::INTEGER AS rank, w1, w2, pair_count, pmi, npmi FROM ranked WHERE rank <= 10"""

WORD_USAGE_DRIFT_SQL = STATS_CTE + r""", neighbours AS (
  SELECT decade, w1 AS word, 'after ' || w2 AS n, pair_count AS c FROM pairs WHERE pair_count > 0
  UNION ALL SELECT decade, w2, 'before ' || w1, pair_count FROM pairs WHERE pair_count > 0
), compared AS (
  SELECT t.word, t.decade, n, coalesce(sum(c) FILTER (WHERE s.decade = t.decade), 0) AS q,
         coalesce(sum(c) FILTER (WHERE s.decade < t.decade), 0) AS p
  FROM (SELECT DISTINCT word, decade FROM neighbours) t
  JOIN neighbours s ON s.word = t.word AND s.decade <= t.decade GROUP BY ALL
), shares AS (
  SELECT word, decade, sum(q) OVER w AS weight, sum(p) OVER w AS earlier_weight,
         q / sum(q) OVER w AS q, p / nullif(sum(p) OVER w, 0) AS p
  FROM compared WINDOW w AS (PARTITION BY word, decade)
)
SELECT word, decade, weight::BIGINT AS weight, earlier_weight::BIGINT AS earlier_weight,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
           + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS drift
FROM shares WHERE earlier_weight > 0 GROUP BY ALL"""
