SELECT h.idlink_va, h.idvisit, s.visit_state_time
FROM (SELECT DISTINCT idlink_va, idvisit FROM hits) h
LEFT JOIN (SELECT idvisit, max(visit_last_action_time) AS visit_state_time FROM visits GROUP BY idvisit) s USING (idvisit)
