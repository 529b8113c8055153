WITH
{parsed_messages},
{current_state},
{visit_half},
firsts AS (
  SELECT a.msg_id, min(k.idlink_va) AS idlink_va
  FROM accepted a JOIN hit_keys k ON k.kafka_push_uuid = a.uuid GROUP BY a.msg_id
)
SELECT f.msg_id, d.* FROM firsts f JOIN documents d ON d.idlink_va = f.idlink_va
