"""Plain DuckDB statements of what some queries compute, with no regard for scale. The tests compare the two."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPLIT_ON_PUNCTUATION_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_SPLIT_ON_PUNCTUATION_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_SPLIT_ON_PUNCTUATION_SQL} AS words FROM benchmark),
item_starts AS (
    SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS start
    FROM items WHERE len(words) > 0
),
item_windows AS (SELECT item_id, array_to_string(words[start:start + size - 1], ' ') AS phrase FROM item_starts),
doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_starts)) AS size FROM docs)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM doc_windows JOIN item_windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

BASE_QUALITY_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""
