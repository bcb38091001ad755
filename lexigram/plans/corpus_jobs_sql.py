"""Equivalent SQL (DuckDB dialect) for the corpus jobs.

Each constant is a complete query over tables registered under their own
names (corpus_files, unigram_lines, bigram_lines, trigram_lines).  They state
what the Spark jobs compute in plain relational terms and serve as test
oracles.  ``RECORDS_CTE`` is the shared start: current deliveries, distinct
lines, records and their parsed fields.
"""

PARSED_CTE = r"""
WITH cur AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY uri ORDER BY loaded_at DESC, file_id DESC) AS rn
    FROM corpus_files) WHERE rn = 1
), raw_lines AS (
  SELECT file_id, row_key, line, 1 AS gram_order FROM unigram_lines
  UNION ALL SELECT file_id, row_key, line, 2 FROM bigram_lines
  UNION ALL SELECT file_id, row_key, line, 3 FROM trigram_lines
), all_lines AS (
  SELECT DISTINCT ON (gram_order, file_id, row_key) gram_order, file_id, row_key, line FROM raw_lines
), lines AS (
  SELECT * FROM all_lines WHERE file_id IN (SELECT file_id FROM cur)
), recs AS (
  SELECT file_id, row_key, gram_order, unnest(string_split(line, chr(10))) AS record FROM lines
), fields AS (
  SELECT *, string_split(record, chr(9)) AS f FROM recs WHERE record <> ''
), parsed AS (
  SELECT file_id, row_key, gram_order, record,
         rtrim(f[1], ' ') AS ngram,
         CASE WHEN f[1] <> '' AND rtrim(f[1], ' ') = '' THEN 0
              ELSE len(string_split(rtrim(f[1], ' '), ' ')) END AS words,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count
  FROM fields
)"""

RECORDS_CTE = PARSED_CTE + r""", records AS (
  SELECT gram_order, ngram, year, match_count FROM parsed
  WHERE words = gram_order AND match_count IS NOT NULL
)"""

NGRAM_RECORDS_SQL = RECORDS_CTE + "\nSELECT gram_order, ngram, year, match_count FROM records"

MALFORMED_RECORDS_SQL = PARSED_CTE + r"""
SELECT file_id, row_key, record,
       CASE WHEN words <> gram_order THEN 'wrong_order'
            WHEN match_count IS NULL THEN 'bad_count'
            ELSE 'bad_year' END AS reason
FROM parsed
WHERE words <> gram_order OR match_count IS NULL OR year IS NULL"""

CURRENT_SHARD_DELIVERIES_SQL = r"""
SELECT uri, arg_max(corpus, (loaded_at, file_id)) AS corpus,
       arg_max(shard_no, (loaded_at, file_id)) AS shard_no,
       max((loaded_at, file_id))[2] AS file_id,
       max(loaded_at) AS loaded_at,
       count(*) AS deliveries, min(loaded_at) AS first_loaded_at
FROM corpus_files GROUP BY uri"""

NGRAM_ORDER_PROFILE_SQL = PARSED_CTE + r"""
SELECT CASE gram_order WHEN 1 THEN '1gram' WHEN 2 THEN '2gram' ELSE '3gram' END AS corpus,
       words::INTEGER AS words, count(*) AS records,
       coalesce(sum(match_count), 0)::BIGINT AS valid_total
FROM parsed GROUP BY ALL"""

SHARD_LOAD_AUDIT_SQL = r"""
WITH cur AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY uri ORDER BY loaded_at DESC, file_id DESC) AS rn
    FROM corpus_files) WHERE rn = 1
), raw_lines AS (
  SELECT file_id, row_key, line, '1gram' AS corpus, 1 AS gram_order FROM unigram_lines
  UNION ALL SELECT file_id, row_key, line, '2gram', 2 FROM bigram_lines
  UNION ALL SELECT file_id, row_key, line, '3gram', 3 FROM trigram_lines
), line_stats AS (
  SELECT corpus, file_id, count(*) AS n_rows, count(DISTINCT row_key) AS n_keys FROM raw_lines GROUP BY ALL
), lines AS (
  SELECT DISTINCT ON (corpus, file_id, row_key) corpus, gram_order, file_id, row_key, line FROM raw_lines
), recs AS (
  SELECT corpus, gram_order, file_id, unnest(string_split(line, chr(10))) AS record FROM lines
), parsed AS (
  SELECT corpus, file_id,
         CASE WHEN f[1] <> '' AND rtrim(f[1], ' ') = '' THEN 0
              ELSE len(string_split(rtrim(f[1], ' '), ' ')) END = gram_order
         AND regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS ok,
         TRY_CAST(f[3] AS BIGINT) AS cnt
  FROM (SELECT *, string_split(record, chr(9)) AS f FROM recs WHERE record <> '')
), rec_stats AS (
  SELECT corpus, file_id, count(*) AS records, count(*) FILTER (WHERE ok) AS valid_records,
         sum(cnt) FILTER (WHERE ok) AS match_total
  FROM parsed GROUP BY ALL
)
SELECT c.file_id, c.corpus, c.file_id IN (SELECT file_id FROM cur) AS is_current,
       coalesce(l.n_rows, 0)::BIGINT AS rows, coalesce(l.n_rows - l.n_keys, 0)::BIGINT AS repeated_rows,
       coalesce(r.records, 0)::BIGINT AS records, coalesce(r.valid_records, 0)::BIGINT AS valid_records,
       coalesce(r.match_total, 0)::BIGINT AS match_total
FROM corpus_files c
LEFT JOIN line_stats l ON l.file_id = c.file_id AND l.corpus = c.corpus
LEFT JOIN rec_stats r ON r.file_id = c.file_id AND r.corpus = c.corpus"""

YEARLY_TOKEN_TOTALS_SQL = RECORDS_CTE + r"""
SELECT gram_order, year, count(*) AS records, count(DISTINCT ngram) AS ngrams,
       sum(match_count)::BIGINT AS match_total
FROM records WHERE year IS NOT NULL GROUP BY ALL"""

NGRAM_YEAR_SPAN_SQL = RECORDS_CTE + r"""
SELECT gram_order, ngram, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year)::INTEGER AS years, sum(match_count)::BIGINT AS match_total
FROM records WHERE year IS NOT NULL AND match_count > 0 GROUP BY ALL"""

WORD_FREQUENCY_BY_YEAR_SQL = RECORDS_CTE + r""", per_word AS (
  SELECT ngram AS word, year, sum(match_count)::BIGINT AS match_count
  FROM records WHERE gram_order = 1 AND year IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT year, sum(match_count)::BIGINT AS year_total FROM per_word GROUP BY ALL
)
SELECT word, year, match_count, year_total,
       CASE WHEN year_total <> 0 THEN match_count / year_total END AS frequency
FROM per_word JOIN totals USING (year)"""

VOCABULARY_BY_DECADE_SQL = RECORDS_CTE + r""", per_word AS (
  SELECT (year // 10)::INTEGER AS decade, ngram, sum(match_count) AS m
  FROM records WHERE gram_order = 1 AND year IS NOT NULL GROUP BY ALL
)
SELECT decade, count(*) FILTER (WHERE m > 0) AS words, sum(m)::BIGINT AS tokens
FROM per_word GROUP BY ALL"""

DECADE_COUNTS_SQL = RECORDS_CTE + r"""
SELECT (year // 10)::INTEGER AS decade, ngram, sum(match_count)::BIGINT AS cnt
FROM records WHERE year IS NOT NULL GROUP BY ALL"""

DELIVERY_CHANGES_SQL = PARSED_CTE.replace("WHERE file_id IN (SELECT file_id FROM cur)", "") + r""", aged AS (
  SELECT uri, file_id, row_number() OVER (PARTITION BY uri ORDER BY loaded_at DESC, file_id DESC) AS age
  FROM (SELECT DISTINCT uri, file_id, loaded_at FROM corpus_files)
), compared AS (
  SELECT * FROM aged WHERE age <= 2 AND uri IN (SELECT uri FROM aged WHERE age = 2)
), sums AS (
  SELECT uri, gram_order, ngram, year,
         (sum(match_count) FILTER (WHERE age = 2))::BIGINT AS previous_count,
         (sum(match_count) FILTER (WHERE age = 1))::BIGINT AS current_count
  FROM parsed JOIN compared USING (file_id)
  WHERE words = gram_order AND match_count IS NOT NULL GROUP BY ALL
)
SELECT * FROM sums WHERE previous_count IS DISTINCT FROM current_count"""

DECADE_KEYWORDS_SQL = RECORDS_CTE + r""", w AS (
  SELECT (year // 10)::INTEGER AS decade, ngram AS word, sum(match_count)::BIGINT AS a
  FROM records WHERE gram_order = 1 AND year IS NOT NULL AND match_count > 0 GROUP BY ALL
), n AS (
  SELECT decade, word, a, (sum(a) OVER (PARTITION BY word) - a)::BIGINT AS b,
         (sum(a) OVER (PARTITION BY decade))::DOUBLE AS c,
         (sum(a) OVER () - sum(a) OVER (PARTITION BY decade))::DOUBLE AS d
  FROM w
), scored AS (
  SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                 + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS keyness
  FROM n WHERE d > 0 AND a / c > b / d
)
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY keyness DESC, word)::INTEGER AS rank,
       word, a AS match_count, b AS other_count, keyness
FROM scored QUALIFY rank <= 20"""
