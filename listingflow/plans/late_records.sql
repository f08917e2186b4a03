-- Late records and the largest lateness in seconds per partition.
WITH records AS (
    SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages
),
marked AS (
    SELECT "partition", "timestamp",
           max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM records
)
SELECT CAST("partition" AS INTEGER) AS "partition", count(*) AS records,
       count(*) FILTER (WHERE "timestamp" < before) AS late,
       coalesce(max(CASE WHEN "timestamp" < before
                         THEN (epoch_us(before) - epoch_us("timestamp")) / 1e6 END), 0.0) AS max_lag_seconds
FROM marked
GROUP BY "partition"
