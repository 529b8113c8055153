WITH
{parsed_messages},
{current_state}
SELECT a.msg_id, k.idlink_va, u.name AS url, pt.name AS page_title,
  CASE WHEN octet_length(h.idvisitor) BETWEEN 1 AND 8 THEN CAST(('0x' || hex(h.idvisitor))::UBIGINT AS VARCHAR) END AS idvisitor,
  v.location_country
FROM accepted a
JOIN hit_keys k ON k.kafka_push_uuid = a.uuid
JOIN (SELECT DISTINCT idlink_va, idvisit, idvisitor, idaction_url, idaction_name FROM hits) h ON h.idlink_va = k.idlink_va
LEFT JOIN actions u ON u.idaction = h.idaction_url
LEFT JOIN actions pt ON pt.idaction = h.idaction_name
LEFT JOIN current_state v ON v.idvisit = h.idvisit
