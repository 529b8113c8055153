-- Every message with its uuid (when usable) and the reason it is not.
parsed_messages AS (
  WITH base AS (
    SELECT msg_id, value, received_at,
           value IS NULL OR regexp_matches(value, '^\s*$') AS blank,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM notifications
  ),
  members AS (
    SELECT b.msg_id, e.value AS v, e.type AS t, e.id AS pos
    FROM (SELECT msg_id, value FROM base WHERE NOT blank AND is_object) b, json_each(b.value) e
    WHERE e.key = 'uuid'
  ),
  last_member AS (
    SELECT msg_id,
           arg_max(CASE WHEN t = 'VARCHAR' THEN v ->> '$' ELSE CAST(v AS VARCHAR) END, pos) AS u,
           arg_max(t, pos) AS member_type
    FROM members GROUP BY msg_id
  )
  SELECT b.msg_id, b.value, b.received_at,
         CASE WHEN NOT b.blank AND b.is_object AND coalesce(l.member_type, 'NULL') <> 'NULL' THEN l.u END AS uuid,
         CASE WHEN b.blank THEN 'empty'
              WHEN NOT b.is_object THEN 'malformed'
              WHEN coalesce(l.member_type, 'NULL') = 'NULL' THEN 'missing_uuid' END AS reason
  FROM base b LEFT JOIN last_member l USING (msg_id)
),
accepted AS (SELECT msg_id, uuid, received_at FROM parsed_messages WHERE reason IS NULL),
hit_keys AS (SELECT DISTINCT idlink_va, kafka_push_uuid FROM hits WHERE kafka_push_uuid IS NOT NULL)
