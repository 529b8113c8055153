WITH
{parsed_messages}
SELECT k.idlink_va, k.kafka_push_uuid, CAST(count(DISTINCT a.msg_id) AS BIGINT) AS messages
FROM hit_keys k JOIN accepted a ON a.uuid = k.kafka_push_uuid
GROUP BY k.idlink_va, k.kafka_push_uuid
