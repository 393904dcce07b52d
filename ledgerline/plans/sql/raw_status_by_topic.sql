-- Raw events per topic and processing status.
SELECT kafka_topic, processing_status, count(*) AS events,
       timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at
FROM raw_events
GROUP BY kafka_topic, processing_status
