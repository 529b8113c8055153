WITH
{parsed_messages},
unmatched AS (
  SELECT a.msg_id, a.uuid FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM hit_keys k WHERE k.kafka_push_uuid = a.uuid)
)
SELECT u.msg_id, u.uuid, k.idlink_va, k.kafka_push_uuid
FROM unmatched u JOIN hit_keys k
  ON lower(regexp_replace(u.uuid, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(k.kafka_push_uuid, '^\s+|\s+$', '', 'g'))
