-- How far the raw table lags behind each topic partition.
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
landed AS (
  SELECT DISTINCT kafka_topic, partition_id, kafka_offset FROM raw_events
  WHERE kafka_topic IS NOT NULL AND partition_id IS NOT NULL AND kafka_offset IS NOT NULL
)
SELECT p.topic, p."partition", max(p."offset") AS latest_offset,
       (SELECT max(l.kafka_offset) FROM landed l WHERE l.kafka_topic = p.topic AND l.partition_id = p."partition") AS landed_offset,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM landed l WHERE l.kafka_topic = p.topic AND l.partition_id = p."partition" AND l.kafka_offset = p."offset")) AS unlanded
FROM pos p
GROUP BY p.topic, p."partition"
