WITH winners AS (
    FROM overdue_correction
    WHERE deal_id IS NOT NULL AND branch_id IS NOT NULL AND as_of IS NOT NULL
      AND issued_at IS NOT NULL AND (change_kind = 'delete' OR (change_kind = 'set' AND dpd >= 0))
    QUALIFY row_number() OVER (PARTITION BY deal_id, branch_id, as_of
                               ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT deal_id, branch_id, as_of, dpd, correction_id FROM winners WHERE change_kind = 'set'
UNION
SELECT deal_id, branch_id, as_of, dpd, NULL
FROM overdue_fact ANTI JOIN winners USING (deal_id, branch_id, as_of)
