WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, raw_id ORDER BY attempt DESC) AS place FROM staging_outcomes
)
SELECT batch_id, count(DISTINCT attempt) AS attempts, count(DISTINCT raw_id) AS events,
  count(*) FILTER (place = 1 AND processing_status = 'PROCESSED') AS processed,
  count(*) FILTER (place = 1 AND processing_status = 'ERROR') AS errors,
  min(started_at) AS started_at, max(handled_at) AS finished_at,
  (epoch_us(max(handled_at)) - epoch_us(min(started_at))) / 1e6 AS run_seconds
FROM ranked GROUP BY batch_id
