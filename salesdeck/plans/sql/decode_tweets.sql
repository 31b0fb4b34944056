-- Tweet documents from the change log.
WITH tweets_ev AS (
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
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingest_ts DESC, line DESC) = 1)
SELECT * FROM tw
