WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), sets AS (
  SELECT doc_id, list_distinct(list_transform(
    range(greatest(len(words) - 4, least(len(words), 1))), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
  )) AS shingles
  FROM split
), postings AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
  SELECT a.doc_id AS source, b.doc_id AS target FROM postings a JOIN postings b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
