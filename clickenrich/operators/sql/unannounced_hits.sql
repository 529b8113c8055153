WITH
{parsed_messages}
SELECT DISTINCT h.idlink_va, h.kafka_push_uuid, h.server_time FROM hits h
WHERE h.kafka_push_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.uuid = h.kafka_push_uuid)
