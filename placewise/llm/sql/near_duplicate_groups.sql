WITH RECURSIVE
split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT src, dst
    FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reachable JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n
