"""Equivalent SQL (DuckDB dialect) for the trigram model flow.

Complete queries over the corpus tables registered under their own names;
they restate the model in relational terms and serve as test oracles.
:func:`model_ctes` builds the count, feature, score and rank steps on top of
any CTE chain that defines ``records`` (gram_order, ngram, year,
match_count), so the corpus, page and document variants share one text.
"""

from lexigram.plans.corpus_jobs_sql import RECORDS_CTE


def count_ctes(by: str = "") -> str:
    """uni, bi, tri count tables (optionally with a leading group column)."""
    key = f"{by}, " if by else ""
    return rf""", uni AS (
  SELECT {key}ngram AS w1, sum(match_count)::BIGINT AS cnt FROM records WHERE gram_order = 1 GROUP BY ALL
), bi AS (
  SELECT {key}s[1] AS w1, s[2] AS w2, sum(match_count)::BIGINT AS cnt
  FROM (SELECT *, string_split(ngram, ' ') AS s FROM records WHERE gram_order = 2) GROUP BY ALL
), tri AS (
  SELECT {key}s[1] AS w1, s[2] AS w2, s[3] AS w3, sum(match_count)::BIGINT AS cnt
  FROM (SELECT *, string_split(ngram, ' ') AS s FROM records WHERE gram_order = 3) GROUP BY ALL
)"""


def model_ctes(c1_word: str = "w2", by: str = "") -> str:
    """Count tables, features, weights, scores and the ranked ``model``."""
    on = (lambda a, b: f"{a}.{by} = {b}.{by} AND ") if by else (lambda a, b: "")
    key = f"t.{by}, " if by else ""
    part = f"{by}, " if by else ""
    c0 = (f"JOIN (SELECT {by}, sum(cnt)::BIGINT AS c0 FROM uni GROUP BY ALL) z ON z.{by} = t.{by}"
          if by else "CROSS JOIN (SELECT sum(cnt)::BIGINT AS c0 FROM uni HAVING count(*) > 0) z")
    return count_ctes(by) + rf""", features AS (
  SELECT {key}t.w1, t.w2, t.w3, t.cnt AS n3, s.cnt AS n2, x.cnt AS n1, c.cnt AS c2, y.cnt AS c1, z.c0
  FROM tri t
  JOIN bi s ON {on('s', 't')}s.w1 = t.w2 AND s.w2 = t.w3 AND s.cnt <> 0
  JOIN uni x ON {on('x', 't')}x.w1 = t.w3 AND x.cnt <> 0
  JOIN bi c ON {on('c', 't')}c.w1 = t.w1 AND c.w2 = t.w2 AND c.cnt <> 0
  JOIN uni y ON {on('y', 't')}y.w1 = t.{c1_word} AND y.cnt <> 0
  {c0}
), weighted AS (
  SELECT *, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2
  FROM features
), scored AS (
  SELECT *, k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0 AS probability
  FROM weighted
), probs AS (
  SELECT * FROM scored WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
), model AS (
  SELECT {part}w1, w2, w3, probability,
         row_number() OVER (PARTITION BY {part}w1, w2 ORDER BY round(probability, 9) DESC, w3)::INTEGER AS rank
  FROM probs
)"""


MODEL_CTE = RECORDS_CTE + model_ctes("w2")
AS_CODED_MODEL_CTE = RECORDS_CTE + model_ctes("w3")

TRIGRAM_COUNTS_SQL = RECORDS_CTE + count_ctes() + "\nSELECT w1, w2, w3, cnt FROM tri"
BIGRAM_COUNTS_SQL = RECORDS_CTE + count_ctes() + "\nSELECT w1, w2, cnt FROM bi"
UNIGRAM_COUNTS_SQL = RECORDS_CTE + count_ctes() + "\nSELECT w1, cnt FROM uni"
CORPUS_TOTAL_SQL = RECORDS_CTE + count_ctes() + "\nSELECT sum(cnt)::BIGINT AS c0 FROM uni HAVING count(*) > 0"

WITH_SUFFIX_COUNT_SQL = RECORDS_CTE + count_ctes() + r"""
SELECT t.w1, t.w2, t.w3, t.cnt AS n3, s.cnt AS n2
FROM tri t JOIN bi s ON s.w1 = t.w2 AND s.w2 = t.w3 AND s.cnt <> 0"""

WITH_WORD_COUNT_SQL = RECORDS_CTE + count_ctes() + r"""
SELECT t.w1, t.w2, t.w3, t.cnt AS n3, s.cnt AS n2, x.cnt AS n1
FROM tri t JOIN bi s ON s.w1 = t.w2 AND s.w2 = t.w3 AND s.cnt <> 0
JOIN uni x ON x.w1 = t.w3 AND x.cnt <> 0"""

WITH_CONTEXT_COUNT_SQL = RECORDS_CTE + count_ctes() + r"""
SELECT t.w1, t.w2, t.w3, t.cnt AS n3, s.cnt AS n2, x.cnt AS n1, c.cnt AS c2
FROM tri t JOIN bi s ON s.w1 = t.w2 AND s.w2 = t.w3 AND s.cnt <> 0
JOIN uni x ON x.w1 = t.w3 AND x.cnt <> 0
JOIN bi c ON c.w1 = t.w1 AND c.w2 = t.w2 AND c.cnt <> 0"""

WITH_BACKOFF_COUNT_SQL = RECORDS_CTE + count_ctes() + r"""
SELECT t.w1, t.w2, t.w3, t.cnt AS n3, s.cnt AS n2, x.cnt AS n1, c.cnt AS c2, y.cnt AS c1
FROM tri t JOIN bi s ON s.w1 = t.w2 AND s.w2 = t.w3 AND s.cnt <> 0
JOIN uni x ON x.w1 = t.w3 AND x.cnt <> 0
JOIN bi c ON c.w1 = t.w1 AND c.w2 = t.w2 AND c.cnt <> 0
JOIN uni y ON y.w1 = t.w2 AND y.cnt <> 0"""

WITH_CORPUS_TOTAL_SQL = MODEL_CTE + "\nSELECT w1, w2, w3, n3, n2, n1, c2, c1, c0 FROM features"

TRIGRAM_PROBABILITIES_SQL = MODEL_CTE + "\nSELECT w1, w2, w3, k3, k2, probability FROM probs"

TRIGRAM_MODEL_SQL = MODEL_CTE + "\nSELECT w1, w2, w3, probability, rank FROM model"

TRIGRAM_MODEL_AS_CODED_SQL = AS_CODED_MODEL_CTE + "\nSELECT w1, w2, w3, probability, rank FROM model"

TRIGRAM_MODEL_ONE_PER_SCORE_SQL = AS_CODED_MODEL_CTE + r""", kept AS (
  SELECT w1, w2, round(probability, 9) AS p9, min(w3) AS w3 FROM model GROUP BY ALL
)
SELECT m.w1, m.w2, m.w3, m.probability,
       row_number() OVER (PARTITION BY m.w1, m.w2 ORDER BY k.p9 DESC, m.w3)::INTEGER AS rank
FROM model m JOIN kept k ON k.w1 = m.w1 AND k.w2 = m.w2 AND k.w3 = m.w3"""

# The same model over the first delivery of every shard instead of its current one.
FIRST_MODEL_CTE = MODEL_CTE.replace("ORDER BY loaded_at DESC, file_id DESC", "ORDER BY loaded_at, file_id")

MODEL_REFRESH_CHANGES_SQL = f"""
SELECT coalesce(o.w1, n.w1) AS w1, coalesce(o.w2, n.w2) AS w2,
       o.w3 AS old_w3, o.probability AS old_probability, n.w3 AS new_w3, n.probability AS new_probability
FROM ({FIRST_MODEL_CTE} SELECT * FROM model WHERE rank = 1) o
FULL JOIN ({MODEL_CTE} SELECT * FROM model WHERE rank = 1) n ON n.w1 = o.w1 AND n.w2 = o.w2
WHERE o.w3 IS DISTINCT FROM n.w3"""

CONTEXT_SCORE_SUMS_SQL = MODEL_CTE + r"""
SELECT w1, w2, count(*) AS continuations, sum(probability) AS score_sum,
       arg_min(w3, rank) AS top_w3, arg_min(probability, rank) AS top_probability
FROM model GROUP BY ALL"""

DROPPED_TRIGRAMS_SQL = RECORDS_CTE + count_ctes() + r""", looked AS (
  SELECT t.w1, t.w2, t.w3, t.cnt AS n3, s.cnt AS n2, x.cnt AS n1, c.cnt AS c2, y.cnt AS c1,
         (SELECT sum(cnt) FROM uni) AS c0
  FROM tri t
  LEFT JOIN bi s ON s.w1 = t.w2 AND s.w2 = t.w3 AND s.cnt <> 0
  LEFT JOIN uni x ON x.w1 = t.w3 AND x.cnt <> 0
  LEFT JOIN bi c ON c.w1 = t.w1 AND c.w2 = t.w2 AND c.cnt <> 0
  LEFT JOIN uni y ON y.w1 = t.w2 AND y.cnt <> 0
), weighted AS (
  SELECT *, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2 FROM looked
), scored AS (
  SELECT *, k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0 AS p FROM weighted
)
SELECT w1, w2, w3, n3,
       CASE WHEN n2 IS NULL THEN 'no_suffix' WHEN n1 IS NULL THEN 'no_word'
            WHEN c2 IS NULL THEN 'no_context' WHEN c1 IS NULL THEN 'no_middle'
            ELSE 'out_of_range' END AS reason
FROM scored
WHERE n2 IS NULL OR n1 IS NULL OR c2 IS NULL OR c1 IS NULL
   OR p IS NULL OR isnan(p) OR p < 0 OR p > 1"""

TRIGRAM_MODEL_BY_DECADE_SQL = (
    RECORDS_CTE.replace(
        "\n), records AS (",
        "\n), undated AS (",
    )
    + r""", records AS (
  SELECT gram_order, ngram, year, match_count, (year // 10)::INTEGER AS decade
  FROM undated WHERE year IS NOT NULL
)"""
    + model_ctes("w2", by="decade")
    + "\nSELECT decade, w1, w2, w3, probability, rank FROM model"
)

NEXT_WORD_TOPK_SQL = MODEL_CTE + r""", probes AS (
  SELECT DISTINCT probe_id,
         regexp_split_to_array(regexp_replace(context, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS w
  FROM next_word_probes WHERE context IS NOT NULL
)
SELECT p.probe_id, m.rank, m.w3, m.probability
FROM probes p JOIN model m ON m.w1 = p.w[1] AND m.w2 = p.w[2]
WHERE len(p.w) = 2 AND p.w[1] <> '' AND m.rank <= 3"""

BACKOFF_MODEL_CTE = RECORDS_CTE + count_ctes() + r""", three AS (
  SELECT w1, w2, w3, cnt AS c, sum(cnt) OVER h AS ch, count(*) OVER h AS th
  FROM tri WHERE cnt > 0 WINDOW h AS (PARTITION BY w1, w2)
), pairs AS (
  SELECT w2 AS w1, w3 AS w2, sum(c) AS c FROM three GROUP BY ALL
), two AS (
  SELECT *, sum(c) OVER h AS ch, count(*) OVER h AS th FROM pairs WINDOW h AS (PARTITION BY w1)
), p1 AS (
  SELECT w2 AS w1, sum(c) AS c, sum(c) / (SELECT sum(c) FROM pairs) AS p FROM pairs GROUP BY w2
), p2 AS (
  SELECT two.w1, w2, two.c, (two.c + th * p) / (ch + th) AS p, th / (ch + th) AS backoff
  FROM two JOIN p1 ON p1.w1 = two.w2
), backoff_model AS (
  SELECT 1 AS gram_order, w1, NULL::VARCHAR AS w2, NULL::VARCHAR AS w3, c::BIGINT AS match_count,
         p AS probability, 0.0::DOUBLE AS backoff FROM p1
  UNION ALL SELECT 2, w1, w2, NULL, c::BIGINT, p, backoff FROM p2
  UNION ALL SELECT 3, t.w1, t.w2, w3, t.c::BIGINT, (t.c + th * p) / (ch + th), th / (ch + th)
  FROM three t JOIN p2 ON p2.w1 = t.w2 AND p2.w2 = t.w3
)"""

BACKOFF_LANGUAGE_MODEL_SQL = BACKOFF_MODEL_CTE + "\nSELECT * FROM backoff_model"
