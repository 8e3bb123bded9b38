-- Every eligible loan-day once, with its bucket and its booked balance, null as 0.
SELECT deal_id, branch_id, as_of, coalesce(buckets.bucket, 'current') AS bucket,
       coalesce(booked_balance, 0) AS balance
FROM (${eligible_days})
LEFT JOIN (${bucket_table}) AS buckets ON threshold = ${threshold_reached}
