-- One record per (partition, offset).
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS rn FROM topic_messages)
WHERE rn = 1
