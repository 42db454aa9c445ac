-- Non-tombstone messages with equal topic, partition, key and value bytes at two or more offsets.
SELECT topic, "partition", min("offset") AS first_offset, count(DISTINCT "offset") AS copies
FROM cdc_messages WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value HAVING count(DISTINCT "offset") >= 2
