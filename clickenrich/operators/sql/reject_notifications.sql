WITH
{parsed_messages}
SELECT msg_id, value, reason FROM parsed_messages WHERE reason IS NOT NULL
