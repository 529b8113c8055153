WITH
{parsed_messages},
{current_state},
{visit_half}
SELECT a.msg_id, d.*
FROM accepted a JOIN hit_keys k ON k.kafka_push_uuid = a.uuid JOIN documents d ON d.idlink_va = k.idlink_va
