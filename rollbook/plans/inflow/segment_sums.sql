-- Both sides of the inflow rate per row of inflow_calendar, dimension and segment.
SELECT opening_date, dimension, coalesce(segment, '') AS segment,
       sum(opening_balance) AS denominator, sum(event_balance) AS numerator
FROM (SELECT opening_date, opening_balance, event_balance,
             unnest(['branch_id', 'office_id', 'deal_type_id', 'loan_type_name',
                     'commercial_type_label']) AS dimension,
             unnest([branch_id::TEXT, office_id::TEXT, deal_type_id::TEXT, loan_type_name,
                     commercial_type_label]) AS segment
      FROM (${inflow_ledger}))
GROUP BY ALL
