-- Messages, keys and share of the topic per partition.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages),
g AS (
  SELECT topic, "partition", count(*) AS messages, count(DISTINCT key) AS distinct_keys
  FROM p GROUP BY topic, "partition"
)
SELECT topic, "partition", messages, distinct_keys,
       messages / sum(messages) OVER (PARTITION BY topic) AS share
FROM g
