"""DuckDB reference queries that compute the expected output of selected corpus jobs for the tests."""

from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256({_LOWERCASE_TEXT}) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT})"""

# Unigram baseline for the language model. DuckDB has no CRC-32, so the held-out ids are substituted into the query.
WORD_FREQUENCY_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, list_contains({{}}, doc_id) AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

# Evaluates every filter permutation step by step on documents grouped by source, labels and failed filters.
FILTER_INTERACTIONS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        IF(len(words) < 50, 'A', ''),
        IF(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        IF(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT *, filter_order[step] AS filter, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
         unnest({list(map("".join, permutations("ABCDE")))}) AS orders(filter_order), range(1, 6) AS numbers(step)),
counts AS (
    SELECT part, filter_order, step::INT AS step, filter,
           sum(IF(NOT is_gone AND NOT fails, n, 0))::BIGINT AS kept,
           sum(IF(NOT is_gone AND fails, n, 0))::BIGINT AS removed,
           sum(IF(is_gone AND fails, n, 0))::BIGINT AS redundant,
           sum(IF(failed = filter, n, 0))::BIGINT AS unique_fails,
           sum(IF(NOT is_gone AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(IF(NOT is_gone AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley FROM counts"""
