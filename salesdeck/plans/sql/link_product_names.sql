-- Names in reviews and tweets with the catalogue products that they stand for.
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
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingest_ts DESC, line DESC) = 1),
tweets_ev AS (
  SELECT ingest_ts, line, json_extract_string(line, '$') AS ev
  FROM doc_log WHERE topic = 'tweets' AND json_valid(line)),
tweets_doc AS (
  SELECT ingest_ts, line, json_extract(ev, '$.fullDocument') AS d
  FROM tweets_ev WHERE json_valid(ev) AND json_type(json_extract(ev, '$.fullDocument')) = 'OBJECT'),
tw AS (
  SELECT * EXCLUDE (ingest_ts, line) FROM (
    SELECT ingest_ts, line,
           json_extract_string(d, '$._id."$oid"') AS doc_id,
           TRY_CAST(json_extract(d, '$.tweet_id') AS BIGINT) AS tweet_id,
           json_extract_string(d, '$.product') AS product,
           json_extract_string(d, '$.tweet_poster') AS tweet_poster,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract(d, '$.tweet_date."$date"') AS BIGINT) / 86400000) AS INT) AS tweet_date,
           json_extract_string(d, '$.tweet_text') AS tweet_text,
           TRY_CAST(json_extract(d, '$.num_comments') AS BIGINT) AS num_comments,
           TRY_CAST(json_extract(d, '$.num_retweets') AS BIGINT) AS num_retweets,
           TRY_CAST(json_extract(d, '$.num_likes') AS BIGINT) AS num_likes,
           TRY_CAST(json_extract(d, '$.num_views') AS BIGINT) AS num_views
    FROM tweets_doc)
  WHERE tweet_id IS NOT NULL AND tweet_text IS NOT NULL AND doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingest_ts DESC, line DESC) = 1),
names AS (
  SELECT product, sum(r) AS review_count, sum(1 - r) AS tweet_count
  FROM (SELECT product, 1 AS r FROM rv UNION ALL SELECT product, 0 FROM tw) WHERE product IS NOT NULL GROUP BY product),
bare AS (
  SELECT name, trim(regexp_replace(lower(regexp_replace(name, '[^A-Za-z0-9\s\x{0B}\x{85}\p{Z}]', '', 'g')), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS b
  FROM (SELECT product AS name FROM names UNION SELECT product_name FROM products)),
n AS (SELECT names.*, b FROM names JOIN bare ON name = product),
p AS (SELECT row_id, product_name, b FROM products JOIN bare ON name = product_name)
SELECT n.product, p.row_id,
       CASE WHEN p.row_id IS NULL THEN 'none' WHEN p.product_name = n.product THEN 'exact' ELSE 'cleaned' END AS match,
       n.review_count, n.tweet_count
FROM n LEFT JOIN p ON p.product_name = n.product OR (p.b = n.b AND n.b <> '')
