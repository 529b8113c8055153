WITH
{current_state}
SELECT * FROM current_state
