-- The first hundred raw sensor messages in (partition, offset) order, as a consumer sees them.
SELECT topic, "partition", "offset", epoch_ms("timestamp") AS timestamp_ms, value AS payload
FROM sensor_raw
ORDER BY "partition", "offset"
LIMIT 100
