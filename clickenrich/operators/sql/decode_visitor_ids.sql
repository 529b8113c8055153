SELECT DISTINCT idlink_va,
  CASE WHEN octet_length(idvisitor) BETWEEN 1 AND 8 THEN CAST(('0x' || hex(idvisitor))::UBIGINT AS VARCHAR) END AS idvisitor
FROM hits
