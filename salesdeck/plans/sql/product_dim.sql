-- Tweeted products with price, mean listing rating and mean tweet sentiment.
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
tws AS (
  SELECT tw.*, CAST(COALESCE(s.total, 0) * 0.7 AS DOUBLE) AS tweet_sentiment_score
  FROM tw LEFT JOIN (
    SELECT doc_id, SUM(lex.score) AS total
    FROM (SELECT doc_id, unnest(string_split(lower(trim(tweet_text, ' ' || chr(9) || chr(13) || chr(10))), ' ')) AS term FROM tw) t
    JOIN lex USING (term) GROUP BY doc_id) s USING (doc_id)),
product_dim AS (
  SELECT p.row_id AS p_row_id, p.product_name, p.category, p.sub_category,
         CAST(p.product_price AS DOUBLE) AS product_price, r.product_rating, t.tweet_sentiment_score
  FROM products p
  JOIN (SELECT product, avg(tweet_sentiment_score) AS tweet_sentiment_score FROM tws GROUP BY 1) t
    ON t.product = p.product_name
  LEFT JOIN (SELECT product, avg(rating) AS product_rating FROM rv GROUP BY 1) r
    ON r.product = p.product_name)
SELECT * FROM product_dim
