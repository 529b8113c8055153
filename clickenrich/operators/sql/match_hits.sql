WITH
{parsed_messages}
SELECT a.msg_id, k.idlink_va, a.uuid FROM accepted a JOIN hit_keys k ON k.kafka_push_uuid = a.uuid
