-- The ten busiest message keys of each topic.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key FROM topic_messages WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS messages FROM p GROUP BY topic, key),
r AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS INTEGER) AS rank, key, messages FROM c)
SELECT topic, rank, key, messages FROM r WHERE rank <= 10
