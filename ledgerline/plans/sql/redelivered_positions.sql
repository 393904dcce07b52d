-- Positions delivered more than once.
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
