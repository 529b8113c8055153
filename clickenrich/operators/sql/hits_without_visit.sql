SELECT DISTINCT idlink_va, idvisit, server_time FROM hits h
WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.idvisit = h.idvisit)
