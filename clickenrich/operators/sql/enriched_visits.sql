WITH
{current_state},
{visit_half}
SELECT * FROM visit_half
