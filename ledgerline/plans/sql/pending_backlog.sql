-- Pending raw events per topic partition.
SELECT kafka_topic, partition_id, count(*) AS pending, min(id) AS min_id, max(id) AS max_id,
       timezone('UTC', min(received_at)) AS oldest_received_at
FROM raw_events
WHERE processing_status = 'NEW'
GROUP BY kafka_topic, partition_id
