"""DuckDB SQL equivalents of the count-based output columns of the corpus jobs."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BASE_RULES_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD_PATTERN}')) AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
),
repeated AS (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (SELECT row_no, count(DISTINCT place + shift) AS n FROM repeated, range(8) shifts(shift) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

# DuckDB has no CRC-32 function, so this query joins each id's ``held_out`` flag from a ``folds`` table.
UNIGRAM_SCORES_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, text, folds.held_out FROM documents LEFT JOIN folds USING (doc_id)
),
tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') || ['']) AS token
    FROM numbered
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
"""
