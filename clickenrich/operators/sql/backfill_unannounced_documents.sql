WITH
{parsed_messages},
{current_state},
{visit_half}
SELECT d.* FROM documents d
WHERE d.kafka_push_uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.uuid = d.kafka_push_uuid)
