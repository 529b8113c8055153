WITH
{parsed_messages},
times AS (SELECT DISTINCT idlink_va, server_time FROM hits)
SELECT a.msg_id, k.idlink_va,
       CAST((epoch_us(a.received_at) - epoch_us(t.server_time)) / 1000000.0 AS DOUBLE) AS delay_seconds
FROM accepted a JOIN hit_keys k ON k.kafka_push_uuid = a.uuid JOIN times t ON t.idlink_va = k.idlink_va
