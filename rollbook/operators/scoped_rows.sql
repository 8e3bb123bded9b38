-- Every snapshot row with its principal, its commercial type label and whether it is eligible.
SELECT *,
       concat(commercial_type_id, '-', description) AS commercial_type_label,
       coalesce(deal_type_id IN (355, 356) AND office_id != 1
                AND NOT contains(commercial_type_label, 'Реализация залога'), false) AS eligible
FROM (${snapshot_principal})
LEFT JOIN commercial_type USING (commercial_type_id)
