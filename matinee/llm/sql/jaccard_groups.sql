WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, translate(
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM numbered_words QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
degrees AS (SELECT doc_id, count(*) AS degree FROM links WHERE doc_id <> other GROUP BY doc_id),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id)
SELECT doc_id, n_shingles, min(other) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes JOIN reachable USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
