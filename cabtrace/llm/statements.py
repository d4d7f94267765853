"""Plain statements, in DuckDB's dialect, of what some corpus queries return. The tests compare the two."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SEARCH_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_SEARCH_WORDS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS varchar) AS item_id, {_SEARCH_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, words[place : place + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items)
    WHERE len(words) > 0),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
phrases AS (
    SELECT doc_id, place, words[1 : width] AS phrase
    FROM ahead JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(words)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, row_number() OVER () AS piece, regexp_extract_all(content, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^.,;:!?\x0A-\x0D]+')) AS content
        FROM documents)),
ahead AS (
    SELECT lang, list(word) OVER (
        PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM (SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)),
sizes AS (SELECT lang, count(*) AS n FROM ahead GROUP BY lang),
frequent AS (
    SELECT lang, words[1 : width] AS parts, count(*) AS a
    FROM (SELECT *, generate_subscripts(words, 1) AS width FROM ahead)
    GROUP BY ALL HAVING count(*) >= 30),
inner_phrases AS (
    SELECT lang, a AS longer_count, len(parts) AS longer_width,
           unnest([parts[1:2], parts[2:3], parts[3:4], parts[1:3], parts[2:4]]) AS parts
    FROM frequent),
absorbed AS (
    SELECT lang, parts FROM frequent JOIN inner_phrases USING (lang, parts)
    WHERE longer_width > len(parts) AND 100 * CAST(longer_count AS hugeint) >= 80 * CAST(a AS hugeint)),
cuts AS (SELECT *, unnest(range(1, len(parts))) AS k FROM frequent ANTI JOIN absorbed USING (lang, parts)),
weakest AS (
    SELECT c.lang, array_to_string(c.parts, ' ') AS phrase, c.a, front.a AS l, back.a AS r,
           CAST(2000000 * CAST(c.a AS hugeint) // (front.a + back.a) AS bigint) AS score
    FROM cuts c
    JOIN frequent front ON front.lang = c.lang AND front.parts = c.parts[1 : k]
    JOIN frequent back ON back.lang = c.lang AND back.parts = c.parts[k + 1 : 4]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.parts ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""
