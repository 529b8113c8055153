WITH
{parsed_messages}
SELECT uuid, CAST(count(*) AS BIGINT) AS messages,
       arg_min(msg_id, (received_at, msg_id)) AS first_msg_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM accepted GROUP BY uuid HAVING count(*) >= 2
