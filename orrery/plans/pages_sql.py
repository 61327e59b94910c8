"""DuckDB statements that state what some of the page jobs return."""

ISIN_LOOKUP_SQL = """
WITH p AS (
  SELECT q.page_id, q.symbol, q.body, upper(q.symbol) AS t, coalesce(i.short_name, upper(q.symbol)) AS qn
  FROM quote_pages q LEFT JOIN instruments i ON i.symbol = q.symbol WHERE q.kind = 'lookup'
)
SELECT page_id, symbol,
  CASE WHEN body IS NULL THEN '-'
       WHEN contains(t, '-') OR contains(t, '^') THEN '-'
       WHEN instr(body, '"' || t || '|') > 0
         THEN split_part(split_part(substr(body, instr(body, '"' || t || '|') + length(t) + 2), '"', 1), '|', 1)
       WHEN instr(lower(body), lower(qn)) > 0 AND instr(body, '"|') > 0
         THEN split_part(split_part(substr(body, instr(body, '"|') + 2), '"', 1), '|', 1)
       ELSE '-' END AS isin
FROM p
"""

PAGE_FIRST_MATCH_SQL = """
SELECT page_id, symbol, kind, nullif(regexp_extract(body, '<title>(.*?)</title>', 1), '') AS match
FROM quote_pages
"""
