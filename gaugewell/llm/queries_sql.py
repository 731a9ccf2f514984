"""Brute-force DuckDB reference SQL for the corpus queries that have a unique correct result."""

EXACT_DEDUP_SQL = r"""
WITH normalized AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
  FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW equal AS (PARTITION BY text)
"""

JACCARD_JOIN_SQL = r"""
WITH RECURSIVE
split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
  FROM split),
shingles AS (
  SELECT DISTINCT doc_id,
    concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
  FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place = 0 OR place + 3 <= n),
sizes AS (
  SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
  SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 90 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
  (SELECT count(*) FROM links WHERE one = doc_id) AS n_links, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""

VECTOR_SEARCH_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
  vec_id, score
FROM scores QUALIFY rank <= 5
"""
