WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
           unnest([array_to_string(words[at_ + 1:at_ + 4], ' ') FOR at_ IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.row_no != b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id,
       (SELECT count(*) FROM sized WHERE sized.row_no = worded.row_no) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row_no = worded.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_no = worded.row_no) AS n_links
FROM worded
