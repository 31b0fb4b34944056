-- Review documents from the change log.
WITH reviews_ev AS (
  SELECT ingest_ts, line, json_extract_string(line, '$') AS ev
  FROM doc_log WHERE topic = 'reviews' AND json_valid(line)),
reviews_doc AS (
  SELECT ingest_ts, line, json_extract(ev, '$.fullDocument') AS d
  FROM reviews_ev WHERE json_valid(ev) AND json_type(json_extract(ev, '$.fullDocument')) = 'OBJECT'),
rv AS (
  SELECT * EXCLUDE (ingest_ts, line) FROM (
    SELECT ingest_ts, line,
           json_extract_string(d, '$._id."$oid"') AS doc_id,
           TRY_CAST(json_extract(d, '$.product_id_AMA') AS BIGINT) AS product_id_AMA,
           json_extract_string(d, '$.product') AS product,
           TRY_CAST(json_extract(d, '$.product_similarity') AS DOUBLE) AS product_similarity,
           TRY_CAST(json_extract(d, '$.price') AS DOUBLE) AS price,
           TRY_CAST(json_extract(d, '$.rating') AS DOUBLE) AS rating,
           json_extract_string(d, '$.availability') AS availability,
           TRY_CAST(json_extract(d, '$.review_count') AS BIGINT) AS review_count,
           json_extract_string(d, '$.amazon_product_name') AS amazon_product_name,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract(d, '$.review_date."$date"') AS BIGINT) / 86400000) AS INT) AS review_date,
           TRY_CAST(json_extract(d, '$.review_score') AS DOUBLE) AS review_score,
           json_extract_string(d, '$.review_text') AS review_text
    FROM reviews_doc)
  WHERE review_text IS NOT NULL AND doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingest_ts DESC, line DESC) = 1)
SELECT * FROM rv
