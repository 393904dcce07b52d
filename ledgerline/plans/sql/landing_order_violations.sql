WITH landed AS (
  SELECT p.producer_id, p.publish_seq, p.topic, p.message_key, min(r.id) AS raw_id
  FROM publish_log p
  JOIN raw_events r ON r.kafka_topic = p.topic AND r.partition_id = p.partition AND r.kafka_offset = p."offset"
  WHERE p.message_key IS NOT NULL
  GROUP BY ALL
)
SELECT a.publish_seq, a.topic, a.message_key, a.raw_id, max(b.publish_seq) AS newest_seq_before
FROM landed a
JOIN landed b ON a.producer_id = b.producer_id AND a.topic = b.topic AND a.message_key = b.message_key
  AND b.publish_seq > a.publish_seq AND b.raw_id < a.raw_id
GROUP BY a.publish_seq, a.topic, a.message_key, a.raw_id
