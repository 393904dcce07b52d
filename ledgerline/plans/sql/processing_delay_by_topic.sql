-- Seconds from landing to staging per topic and outcome.
SELECT kafka_topic, processing_status, count(*) AS events,
       avg((epoch_us(processed_at) - epoch_us(received_at)) / 1000000.0) AS avg_delay_seconds,
       max((epoch_us(processed_at) - epoch_us(received_at)) / 1000000.0) AS max_delay_seconds
FROM raw_events
WHERE processing_status IN ('PROCESSED', 'ERROR') AND received_at IS NOT NULL AND processed_at IS NOT NULL
GROUP BY kafka_topic, processing_status
