SELECT DISTINCT idvisit, visit_last_action_time,
  CASE WHEN regexp_matches(hex(location_ip), '^0*[0-9A-F]{1,8}$') THEN
    CAST((('0x' || right(hex(location_ip), 8))::BIGINT >> 24) & 255 AS VARCHAR) || '.' ||
    CAST((('0x' || right(hex(location_ip), 8))::BIGINT >> 16) & 255 AS VARCHAR) || '.' ||
    CAST((('0x' || right(hex(location_ip), 8))::BIGINT >> 8) & 255 AS VARCHAR) || '.' ||
    CAST(('0x' || right(hex(location_ip), 8))::BIGINT & 255 AS VARCHAR) END AS location_ip
FROM visits
