"""Brute-force reference implementations of the built-in jobs in plain DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_WHITESPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS words,
           least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS stretch
    FROM items
), stretches AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS stretch
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, stretch)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '') AS items
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(items) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs JOIN found USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1:i + 4], ' ')
                   FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

HOST_QUALITY = f"""
WITH docs AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, {_NON_WHITESPACE}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE})]
               AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
           unnest([array_to_string(words[i + 1:i + 8], ' ') FOR i IN range(len(words) - 7)]) AS run
    FROM docs
), repeated AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[ \\t-\\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM repeated r WHERE r.doc_id = docs.doc_id) AS n_repeat_words,
           len(lines) AS n_lines
    FROM docs
), judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * n_lines AS failed
    FROM measured
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(failed)::DOUBLE AS k
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT sum(k) / sum(n) AS mean,
           ((sum(k * k / n) - sum(k) * mean) / nullif(mean * (1 - mean), 0) - (count(*) - 1))
               / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 1), 10000), 10000) AS weight
    FROM hosts
), rates AS (
    SELECT host, (k + mean * weight) / (n + weight) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM judged LEFT JOIN rates USING (host)
"""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           unnest(range(len(string_split(text, chr(10))))) AS number
    FROM documents
), windows AS (
    SELECT doc_id, number, max(number) OVER ahead AS last_number,
           list(trim(line, ' ' || chr(9) || chr(13))) OVER ahead AS run
    FROM lines WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS goes
    FROM (SELECT * FROM windows WHERE len(run) = 3
          QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1)
)
SELECT doc_id,
       if(count(line) > 0,
          coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), ''),
          NULL) AS text,
       coalesce(list(number::INT ORDER BY number) FILTER (goes), []) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""
