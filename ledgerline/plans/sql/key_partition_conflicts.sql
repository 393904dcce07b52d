-- Message keys held in more than one partition of a topic.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key FROM topic_messages WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS messages
FROM p
GROUP BY topic, key
HAVING count(DISTINCT "partition") > 1
