"""DuckDB statements that state what the corpus and prompt jobs return."""

# Marks that become tokens, in processing order.
_MARKS = [";", "-", "$", ":", ",", ".", "?", "!", "&", "\n"]


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''").replace("\n", "' || chr(10) || '") + "'"


def _corpus_token_expr(col: str) -> str:
    expr = col
    for m in _MARKS:
        expr = f"replace(replace({expr}, {_sql_str(m)}, {_sql_str(' ' + m + ' ')}), '  ', ' ')"
    expr = f"replace({expr}, chr(10) || ' ' || chr(10), chr(10) || chr(10))"
    return f"string_split({expr}, ' ')"


def _prompt_token_expr(col: str) -> str:
    standin = "chr(57344)"
    expr = f"replace({col}, chr(10) || chr(10), {standin})"
    for m in _MARKS:
        expr = f"replace(replace({expr}, {_sql_str(m)}, {_sql_str(' ' + m)}), '  ', ' ')"
    expr = f"replace(replace({expr}, {standin}, ' ' || {standin}), '  ', ' ')"
    return f"list_transform(string_split({expr}, ' '), lambda x: replace(x, {standin}, chr(10) || chr(10)))"


CORPUS_TOKENS = _corpus_token_expr("text")
PROMPT_TOKENS = _prompt_token_expr("prompt")
CHARS = "regexp_extract_all(text, '(?s).')"

TOKENIZE_CORPUS_SQL = f"""
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT doc_id, {CORPUS_TOKENS} AS tokens FROM corpus_docs WHERE text IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS pos)
"""

WORD_VOCABULARY_SQL = f"""
WITH toks AS (SELECT unnest({CORPUS_TOKENS}) AS token FROM corpus_docs WHERE text IS NOT NULL)
SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS token_id,
       CAST(count(*) AS BIGINT) AS freq
FROM toks GROUP BY token
"""

CHAR_VOCABULARY_SQL = f"""
WITH cs AS (
  SELECT unnest({CHARS}) AS token FROM corpus_docs WHERE text IS NOT NULL
  UNION ALL SELECT NULL
), counted AS (
  SELECT token, count(token) AS freq FROM cs GROUP BY token HAVING token IS NOT NULL
  UNION ALL SELECT chr(10), 0
), merged AS (SELECT token, sum(freq) AS freq FROM counted GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS token_id,
       CAST(freq AS BIGINT) AS freq
FROM merged
"""

NON_LETTER_CHARS_SQL = f"""
WITH cs AS (SELECT unnest({CHARS}) AS ch FROM corpus_docs WHERE text IS NOT NULL)
SELECT ch, CAST(unicode(ch) AS INTEGER) AS code_point, CAST(count(*) AS BIGINT) AS freq
FROM cs WHERE NOT regexp_matches(ch, '^\\pL$') GROUP BY ch
"""

CORPUS_STATS_SQL = f"""
WITH d AS (SELECT source, text, {CORPUS_TOKENS} AS tokens FROM corpus_docs),
totals AS (
  SELECT source, count(*) AS n_docs, coalesce(sum(length(text)), 0) AS n_chars,
         coalesce(sum(CASE WHEN text IS NOT NULL THEN len(tokens) END), 0) AS n_tokens
  FROM d GROUP BY source
), dc AS (
  SELECT source, count(DISTINCT c) AS n FROM (
    SELECT source, unnest({CHARS}) AS c FROM d WHERE text IS NOT NULL) GROUP BY source
), dt AS (
  SELECT source, count(DISTINCT t) AS n FROM (
    SELECT source, unnest(tokens) AS t FROM d WHERE text IS NOT NULL) GROUP BY source
)
SELECT t.source, CAST(n_docs AS BIGINT) AS n_docs, CAST(n_chars AS BIGINT) AS n_chars,
       CAST(coalesce(dc.n, 0) AS BIGINT) AS n_distinct_chars, CAST(n_tokens AS BIGINT) AS n_tokens,
       CAST(coalesce(dt.n, 0) AS BIGINT) AS n_distinct_tokens
FROM totals t LEFT JOIN dc USING (source) LEFT JOIN dt USING (source)
"""

WORD_SEQUENCE_EXAMPLES_SQL = f"""
WITH toks AS (SELECT doc_id, {CORPUS_TOKENS} AS tokens FROM corpus_docs WHERE text IS NOT NULL),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS token_id
  FROM (SELECT DISTINCT unnest(tokens) AS token FROM toks)
), pos_tokens AS (
  SELECT doc_id, p - 1 AS p0, tokens[p] AS token
  FROM toks, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS p)
), coded AS (
  SELECT doc_id, list(token_id ORDER BY p0) AS ids FROM pos_tokens JOIN vocab USING (token) GROUP BY doc_id
)
SELECT doc_id, CAST(j AS INTEGER) AS pos, ids[j + 1: j + 10] AS context, ids[j + 11] AS target
FROM coded, LATERAL (SELECT unnest(range(0, len(ids) - 10)) AS j)
"""

CHAR_SEQUENCE_EXAMPLES_SQL = """
WITH docs AS (SELECT doc_id, regexp_extract_all(chr(10) || text, '(?s).') AS cs FROM corpus_docs
              WHERE text IS NOT NULL),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS token_id
  FROM (SELECT DISTINCT unnest(cs) AS token FROM docs UNION SELECT chr(10))
), pos_chars AS (
  SELECT doc_id, p - 1 AS p0, cs[p] AS token
  FROM docs, LATERAL (SELECT unnest(range(1, len(cs) + 1)) AS p)
), coded AS (
  SELECT doc_id, list(token_id ORDER BY p0) AS ids FROM pos_chars JOIN vocab USING (token) GROUP BY doc_id
)
SELECT doc_id, CAST(j AS INTEGER) AS pos, ids[j + 1: j + 100] AS context, ids[j + 101] AS target
FROM coded, LATERAL (SELECT unnest(range(0, len(ids) - 100)) AS j)
"""

TOKENIZE_PROMPTS_SQL = f"""
SELECT prompt_id, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT prompt_id, {PROMPT_TOKENS} AS tokens FROM prompts WHERE prompt IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS pos)
"""

PAD_PROMPT_CONTEXT_SQL = f"""
WITH u AS (
  SELECT prompt_id, unit,
         CASE WHEN unit = 'word' THEN {PROMPT_TOKENS}
              ELSE regexp_extract_all(prompt, '(?s).') END AS units,
         CASE WHEN unit = 'word' THEN 10 ELSE 100 END AS l
  FROM prompts WHERE prompt IS NOT NULL
)
SELECT prompt_id, unit,
       CASE WHEN len(units) >= l THEN units[len(units) - l + 1:]
            ELSE list_concat(list_transform(range(l - len(units)), lambda x: chr(10)), units) END AS context
FROM u
"""

NGRAM_MODEL_SQL = f"""
WITH toks AS (SELECT {CORPUS_TOKENS} AS tokens FROM corpus_docs WHERE text IS NOT NULL),
pairs AS (
  SELECT k, CASE WHEN k = 0 THEN []::VARCHAR[] ELSE tokens[i - k + 1: i] END AS context, tokens[i + 1] AS next
  FROM toks, (SELECT unnest([0, 1, 2]) AS k) ks, LATERAL (SELECT unnest(range(k, len(tokens))) AS i)
), counts AS (SELECT k, context, next, count(*) AS c FROM pairs GROUP BY ALL)
SELECT CAST(k AS INTEGER) AS k, context, next, CAST(c AS BIGINT) AS count,
       c / sum(c) OVER (PARTITION BY k, context) AS prob
FROM counts
"""

NGRAM_CROSS_ENTROPY_SQL = f"""
WITH toks AS (SELECT {CORPUS_TOKENS} AS tokens FROM corpus_docs WHERE text IS NOT NULL),
pairs AS (
  SELECT k, CASE WHEN k = 0 THEN []::VARCHAR[] ELSE tokens[i - k + 1: i] END AS context, tokens[i + 1] AS next
  FROM toks, (SELECT unnest([0, 1, 2]) AS k) ks, LATERAL (SELECT unnest(range(k, len(tokens))) AS i)
), counts AS (SELECT k, context, next, count(*) AS c FROM pairs GROUP BY ALL),
totals AS (SELECT k, context, sum(c) AS t FROM counts GROUP BY ALL),
v AS (SELECT count(*) AS v FROM counts WHERE k = 0),
ex AS (
  SELECT tokens[i - 1: i] AS c2, tokens[i: i] AS c1, tokens[i + 1] AS target
  FROM toks, LATERAL (SELECT unnest(range(10, len(tokens))) AS i)
), scored AS (
  SELECT ex.*, t2.t AS t2, n2.c AS n2, t1.t AS t1, n1.c AS n1, t0.t AS t0, n0.c AS n0
  FROM ex
  LEFT JOIN totals t2 ON t2.k = 2 AND t2.context = ex.c2
  LEFT JOIN counts n2 ON n2.k = 2 AND n2.context = ex.c2 AND n2.next = ex.target
  LEFT JOIN totals t1 ON t1.k = 1 AND t1.context = ex.c1
  LEFT JOIN counts n1 ON n1.k = 1 AND n1.context = ex.c1 AND n1.next = ex.target
  LEFT JOIN totals t0 ON t0.k = 0
  LEFT JOIN counts n0 ON n0.k = 0 AND n0.next = ex.target
), losses AS (
  SELECT -ln((CASE WHEN t2 IS NOT NULL THEN coalesce(n2, 0) WHEN t1 IS NOT NULL THEN coalesce(n1, 0)
                   ELSE coalesce(n0, 0) END + 1.0)
             / (coalesce(t2, t1, t0) + (SELECT v FROM v))) AS loss
  FROM scored
)
SELECT CAST(count(*) AS BIGINT) AS n_examples, avg(loss) AS mean_loss, exp(avg(loss)) AS perplexity
FROM losses
"""

_EXAMPLE_POSITIONS_CTE = f"""
WITH toks AS (SELECT doc_id, {CORPUS_TOKENS} AS tokens FROM corpus_docs WHERE text IS NOT NULL),
ex AS (
  SELECT doc_id, j AS pos, tokens FROM toks, LATERAL (SELECT unnest(range(0, len(tokens) - 10)) AS j)
)
"""

SHUFFLE_BATCHES_SQL = _EXAMPLE_POSITIONS_CTE + """
, keyed AS (
  SELECT doc_id, pos, epoch,
         CAST(('0x' || substr(md5('0:' || CAST(epoch AS VARCHAR) || ':' || CAST(doc_id AS VARCHAR) || ':'
                                  || CAST(pos AS VARCHAR)), 1, 15)) AS BIGINT) AS k
  FROM ex, (SELECT unnest([0, 1]) AS epoch)
), placed AS (
  SELECT doc_id, pos, epoch, row_number() OVER (PARTITION BY epoch ORDER BY k, doc_id, pos) - 1 AS p FROM keyed
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, CAST(epoch AS INTEGER) AS epoch, CAST(p // 480 AS BIGINT) AS batch,
       CAST(p % 480 AS INTEGER) AS slot
FROM placed
"""


def _detok(expr: str) -> str:
    for m in _MARKS:
        expr = f"replace({expr}, {_sql_str(' ' + m)}, {_sql_str(m)})"
    return f"replace({expr}, chr(10) || ' ', chr(10))"


DECODE_SEQUENCES_SQL = _EXAMPLE_POSITIONS_CTE + f"""
SELECT doc_id, CAST(pos AS INTEGER) AS pos, {_detok("array_to_string(tokens[pos + 1: pos + 11], ' ')")} AS text
FROM ex
"""

_LINES = "string_split(replace(replace(text, chr(10) || chr(10), chr(10)), chr(10), ' '), ' ')"

COMPARE_TOKENIZERS_SQL = f"""
WITH texts AS (
  SELECT text, true AS known FROM corpus_docs WHERE text IS NOT NULL
  UNION ALL SELECT prompt, false FROM prompts WHERE prompt IS NOT NULL
), tokens AS (
  SELECT 'characters' AS method, unnest({CHARS}) AS token, known FROM texts
  UNION ALL SELECT 'spaces', unnest(string_split(text, ' ')), known FROM texts
  UNION ALL SELECT 'lines', unnest({_LINES}), known FROM texts
  UNION ALL SELECT 'words', unnest({CORPUS_TOKENS}), known FROM texts
), counts AS (
  SELECT method, token, count_if(known) AS n, count_if(NOT known) AS asked FROM tokens GROUP BY ALL
)
SELECT method, sum(n)::BIGINT AS n_tokens, count_if(n > 0)::BIGINT AS n_distinct, count_if(n = 1)::BIGINT AS n_once,
       coalesce(sum(asked) FILTER (n = 0), 0) / nullif(sum(asked), 0) AS unknown_share
FROM counts GROUP BY method
"""
