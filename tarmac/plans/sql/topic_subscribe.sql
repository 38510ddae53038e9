SELECT msg_id, topic_partition, topic_offset, CAST(sent_at AS TIMESTAMP) AS sent_at, payload
FROM flight_messages
