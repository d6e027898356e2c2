"""DuckDB queries for the corpus report columns that can be expressed in SQL."""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS phrase FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT doc_id, min(place) OVER three AS first_place, place AS last_place,
        list(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))) OVER three AS passage
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
), repeats AS (
    SELECT * FROM windows WHERE len(passage) = 3
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place, true AS gone FROM repeats
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item, size, unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), texts AS (
    SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS place,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SECRET_COUNTS = r"""
SELECT doc_id,
    len([
        value FOR value IN regexp_extract_all(
            body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) IF length(value) >= 8
    ]) AS n_assign,
    len(regexp_extract_all(body, 'AKIA[A-Z0-9]{12,}')) AS n_access,
    len(regexp_extract_all(body, '[0-9a-f]{32,}')) AS n_hex
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS body FROM documents)
"""
