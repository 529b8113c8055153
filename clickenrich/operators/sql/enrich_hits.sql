WITH
{current_state},
{visit_half}
SELECT * FROM documents
