-- Correlations of reputation, sales and profit over products.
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
  GROUP BY product),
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
tweet_sentiments AS (
  SELECT CAST(tweet_id AS VARCHAR) AS tweet_id, product AS t_product_name, tweet_poster, tweet_text,
         tweet_sentiment_score, num_comments, num_retweets, num_likes, num_views, tweet_date,
         CAST(year(tweet_date) AS INT) AS year, CAST(month(tweet_date) AS INT) AS month
  FROM tws
  WHERE tweet_id IS NOT NULL AND product IS NOT NULL AND tweet_poster IS NOT NULL AND tweet_text IS NOT NULL
    AND num_comments IS NOT NULL AND num_retweets IS NOT NULL AND num_likes IS NOT NULL
    AND num_views IS NOT NULL AND tweet_date IS NOT NULL),
opinions AS (
  SELECT t.product_name, t.tweet_score, rs.amazon_rating_avg, rs.amazon_sentiment_score
  FROM (SELECT t_product_name AS product_name, avg(tweet_sentiment_score) AS tweet_score FROM tweet_sentiments GROUP BY 1) t
  JOIN review_sentiments rs ON rs.a_product_name = t.product_name),
l AS (SELECT * EXCLUDE (ingest_ts) FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
h AS (SELECT * EXCLUDE (ingest_ts) FROM order_headers QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingest_ts) = 1),
order_fact AS (
  SELECT h.order_id, DATE '1970-01-01' + h.order_date AS order_date, h.customer, l.product_bought,
         l.location_bought, avg(CAST(p.product_price AS DOUBLE)) AS product_price,
         SUM(l.sales) AS overall_sales, SUM(l.quantity) AS quantity_total, SUM(l.profit) AS overall_profit,
         CAST(year(DATE '1970-01-01' + h.order_date) AS INT) AS year,
         CAST(month(DATE '1970-01-01' + h.order_date) AS INT) AS month
  FROM l JOIN h ON l.order_id = h.order_id JOIN products p ON l.product_bought = p.row_id
  WHERE l.sales IS NOT NULL AND l.quantity IS NOT NULL AND l.discount IS NOT NULL AND NOT isnan(l.discount)
    AND l.profit IS NOT NULL AND l.location_bought IS NOT NULL
    AND h.order_date IS NOT NULL AND h.ship_date IS NOT NULL AND h.ship_mode IS NOT NULL AND h.customer IS NOT NULL
    AND p.product_name IS NOT NULL AND p.product_code IS NOT NULL AND p.category IS NOT NULL
    AND p.sub_category IS NOT NULL AND p.product_price IS NOT NULL
  GROUP BY h.order_id, h.order_date, h.customer, l.product_bought, l.location_bought),
product_dim AS (
  SELECT p.row_id AS p_row_id, p.product_name, p.category, p.sub_category,
         CAST(p.product_price AS DOUBLE) AS product_price, r.product_rating, t.tweet_sentiment_score
  FROM products p
  JOIN (SELECT product, avg(tweet_sentiment_score) AS tweet_sentiment_score FROM tws GROUP BY 1) t
    ON t.product = p.product_name
  LEFT JOIN (SELECT product, avg(rating) AS product_rating FROM rv GROUP BY 1) r
    ON r.product = p.product_name),
sold AS (
  SELECT pd.p_row_id, CAST(SUM(f.overall_profit) AS DOUBLE) AS total_profit, CAST(SUM(f.overall_sales) AS DOUBLE) AS total_sales,
         avg(pd.product_rating) AS avg_rating, avg(pd.tweet_sentiment_score) AS avg_sentiment
  FROM order_fact f JOIN product_dim pd ON f.product_bought = pd.p_row_id GROUP BY pd.p_row_id)
SELECT 2 AS hypothesis, 'tweet_score' AS measure_a, 'amazon_rating_avg' AS measure_b, count(*) AS products,
       CASE WHEN min(tweet_score) < max(tweet_score) AND min(amazon_rating_avg) < max(amazon_rating_avg) THEN corr(tweet_score, amazon_rating_avg) END AS correlation
FROM opinions WHERE tweet_score IS NOT NULL AND amazon_rating_avg IS NOT NULL
UNION ALL SELECT 2 AS hypothesis, 'tweet_score' AS measure_a, 'amazon_sentiment_score' AS measure_b, count(*) AS products,
       CASE WHEN min(tweet_score) < max(tweet_score) AND min(amazon_sentiment_score) < max(amazon_sentiment_score) THEN corr(tweet_score, amazon_sentiment_score) END AS correlation
FROM opinions WHERE tweet_score IS NOT NULL AND amazon_sentiment_score IS NOT NULL
UNION ALL SELECT 5 AS hypothesis, 'total_sales' AS measure_a, 'avg_rating' AS measure_b, count(*) AS products,
       CASE WHEN min(total_sales) < max(total_sales) AND min(avg_rating) < max(avg_rating) THEN corr(total_sales, avg_rating) END AS correlation
FROM sold WHERE total_sales IS NOT NULL AND avg_rating IS NOT NULL
UNION ALL SELECT 5 AS hypothesis, 'total_sales' AS measure_a, 'avg_sentiment' AS measure_b, count(*) AS products,
       CASE WHEN min(total_sales) < max(total_sales) AND min(avg_sentiment) < max(avg_sentiment) THEN corr(total_sales, avg_sentiment) END AS correlation
FROM sold WHERE total_sales IS NOT NULL AND avg_sentiment IS NOT NULL
UNION ALL SELECT 5 AS hypothesis, 'total_profit' AS measure_a, 'avg_rating' AS measure_b, count(*) AS products,
       CASE WHEN min(total_profit) < max(total_profit) AND min(avg_rating) < max(avg_rating) THEN corr(total_profit, avg_rating) END AS correlation
FROM sold WHERE total_profit IS NOT NULL AND avg_rating IS NOT NULL
UNION ALL SELECT 5 AS hypothesis, 'total_profit' AS measure_a, 'avg_sentiment' AS measure_b, count(*) AS products,
       CASE WHEN min(total_profit) < max(total_profit) AND min(avg_sentiment) < max(avg_sentiment) THEN corr(total_profit, avg_sentiment) END AS correlation
FROM sold WHERE total_profit IS NOT NULL AND avg_sentiment IS NOT NULL
