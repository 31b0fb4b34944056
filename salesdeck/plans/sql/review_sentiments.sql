-- Per reviewed name: greatest review count, mean score and mean sentiment of relevant complete reviews.
WITH lex AS (
  SELECT replace(regexp_replace(substr(line, instr(line, chr(9)) + 1), chr(13) || '$', ''), '#', '') AS term,
         max(TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(20,10))) AS score
  FROM lexicon_lines
  WHERE instr(line, chr(9)) > 0 AND TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(20,10)) IS NOT NULL
  GROUP BY 1),
reviews_ev AS (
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
rvs AS (
  SELECT rv.*, CAST(COALESCE(s.total, 0) * 0.7 AS DOUBLE) AS review_sentiment_score
  FROM rv LEFT JOIN (
    SELECT doc_id, SUM(lex.score) AS total
    FROM (SELECT doc_id, unnest(string_split(lower(trim(review_text, ' ' || chr(9) || chr(13) || chr(10))), ' ')) AS term FROM rv) t
    JOIN lex USING (term) GROUP BY doc_id) s USING (doc_id)),
review_sentiments AS (
  SELECT product AS a_product_name, max(review_count) AS number_of_amazon_reviews,
         avg(review_score) AS amazon_rating_avg, avg(review_sentiment_score) AS amazon_sentiment_score
  FROM rvs
  WHERE product_similarity > 0.35 AND NOT isnan(product_similarity)
    AND product_id_AMA IS NOT NULL AND product IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND rating IS NOT NULL AND NOT isnan(rating) AND availability IS NOT NULL AND review_count IS NOT NULL
    AND amazon_product_name IS NOT NULL AND review_date IS NOT NULL AND review_score IS NOT NULL
    AND NOT isnan(review_score) AND review_text IS NOT NULL
  GROUP BY product)
SELECT * FROM review_sentiments
