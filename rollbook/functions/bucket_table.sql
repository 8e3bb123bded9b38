-- The overdue buckets.
SELECT *
FROM (VALUES (1, '1-30'), (31, '31-60'), (61, '61-90'), (91, '91-120'), (121, '121-150'),
             (151, '151-180'), (181, '180+')) AS buckets (threshold, bucket)
