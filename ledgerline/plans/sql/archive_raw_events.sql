-- Handled raw events over a week older than the newest one, by topic and day of receipt.
SELECT kafka_topic, CAST(received_at AS DATE) AS day,
       count(*) FILTER (processing_status = 'PROCESSED') AS processed,
       count(*) FILTER (processing_status = 'ERROR') AS errors, min(id) AS first_id, max(id) AS last_id
FROM raw_events
WHERE processing_status IN ('PROCESSED', 'ERROR')
  AND received_at < (SELECT max(received_at) FROM raw_events) - INTERVAL 168 HOUR
GROUP BY ALL
