-- The latest version of each review that was not deleted.
WITH ev AS (
  SELECT event_no, json_extract_string(line, '$') AS e FROM doc_changes WHERE topic = 'reviews' AND json_valid(line)),
latest AS (
  SELECT json_extract_string(e, '$.documentKey._id."$oid"') AS doc_id, json_extract(e, '$.fullDocument') AS d
  FROM ev WHERE json_valid(e) AND json_extract_string(e, '$.documentKey._id."$oid"') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY event_no DESC) = 1)
SELECT doc_id, TRY_CAST(json_extract(d, '$.product_id_AMA') AS BIGINT) AS product_id_AMA,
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
FROM latest WHERE json_type(d) = 'OBJECT'
