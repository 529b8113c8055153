WITH
{parsed_messages}
SELECT msg_id, uuid, reason FROM parsed_messages
