-- One scored row per complete tweet.
WITH lex AS (
  SELECT replace(regexp_replace(substr(line, instr(line, chr(9)) + 1), chr(13) || '$', ''), '#', '') AS term,
         max(TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(20,10))) AS score
  FROM lexicon_lines
  WHERE instr(line, chr(9)) > 0 AND TRY_CAST(split_part(line, chr(9), 1) AS DECIMAL(20,10)) IS NOT NULL
  GROUP BY 1),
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
    AND num_views IS NOT NULL AND tweet_date IS NOT NULL)
SELECT * FROM tweet_sentiments
