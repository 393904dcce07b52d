-- Distinct positions per topic in one-minute windows of the message timestamp.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', timestamp) AS ts FROM topic_messages)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS messages
FROM p
GROUP BY topic, time_bucket(INTERVAL 1 MINUTE, ts)
