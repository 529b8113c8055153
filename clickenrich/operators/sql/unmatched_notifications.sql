WITH
{parsed_messages}
SELECT a.msg_id, a.uuid, a.received_at FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM hit_keys k WHERE k.kafka_push_uuid = a.uuid)
