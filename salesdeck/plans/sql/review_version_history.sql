-- Every version of each review, with the time it was replaced or deleted.
WITH ev AS (
  SELECT event_no, ingest_ts, json_extract_string(line, '$') AS e FROM doc_changes WHERE topic = 'reviews' AND json_valid(line)),
s AS (
  SELECT event_no, ingest_ts, json_extract_string(e, '$.documentKey._id."$oid"') AS doc_id, json_extract(e, '$.fullDocument') AS d
  FROM ev WHERE json_valid(e) AND json_extract_string(e, '$.documentKey._id."$oid"') IS NOT NULL),
v AS (
  SELECT event_no, ingest_ts, doc_id, coalesce(json_type(d) = 'OBJECT', false) AS alive,
         json_extract_string(d, '$.product') AS product, TRY_CAST(json_extract(d, '$.price') AS DOUBLE) AS price,
         TRY_CAST(json_extract(d, '$.rating') AS DOUBLE) AS rating, json_extract_string(d, '$.availability') AS availability,
         TRY_CAST(json_extract(d, '$.review_count') AS BIGINT) AS review_count,
         TRY_CAST(json_extract(d, '$.review_score') AS DOUBLE) AS review_score,
         json_extract_string(d, '$.review_text') AS review_text FROM s),
k AS (
  SELECT *, row(alive, product, price, rating, availability, review_count, review_score, review_text)::VARCHAR AS state FROM v),
c AS (
  SELECT *, lag(state) OVER w AS before, lag(alive) OVER w AS was_alive FROM k WINDOW w AS (PARTITION BY doc_id ORDER BY event_no)),
changes AS (
  SELECT * FROM c WHERE CASE WHEN alive THEN before IS NULL OR state <> before ELSE coalesce(was_alive, false) END),
ended AS (
  SELECT *, lead(ingest_ts) OVER (PARTITION BY doc_id ORDER BY event_no) AS valid_to FROM changes)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY event_no) AS INT) AS version, ingest_ts AS valid_from,
       valid_to, product, price, rating, availability, review_count, review_score, review_text
FROM ended WHERE alive
