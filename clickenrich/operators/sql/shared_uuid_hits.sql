SELECT kafka_push_uuid, CAST(count(*) AS BIGINT) AS hits, min(idlink_va) AS first_idlink_va, max(idlink_va) AS last_idlink_va
FROM (SELECT DISTINCT idlink_va, kafka_push_uuid FROM hits WHERE kafka_push_uuid IS NOT NULL)
GROUP BY kafka_push_uuid HAVING count(*) >= 2
