WITH searches AS (
    SELECT as_of,
           unnest(['loan_request', 'loan_request_dim', 'counterparty', 'commercial_type', 'fx_rate',
                   'legacy_snapshot']) AS lookup_table,
           unnest([false, false, customer_id IS NULL, commercial_type_id IS NULL,
                   currency_id IS NULL, false]) AS keyless,
           unnest([
               EXISTS (FROM loan_request AS other WHERE other.deal_id = own.deal_id),
               EXISTS (FROM loan_request_dim AS other WHERE other.deal_id = own.deal_id),
               EXISTS (FROM counterparty AS other
                       WHERE other.customer_id = own.customer_id
                         AND other.branch_id = own.branch_id),
               EXISTS (FROM commercial_type AS other
                       WHERE other.commercial_type_id = own.commercial_type_id),
               EXISTS (FROM fx_rate AS other
                       WHERE other.currency_id = own.currency_id AND other.as_of = own.as_of),
               EXISTS (FROM legacy_snapshot AS other
                       WHERE other.deal_id = own.deal_id AND other.branch_id = own.branch_id
                         AND other.as_of = own.as_of)
           ]) AS found
    FROM (SELECT DISTINCT * FROM loan_snapshot) AS own
)
SELECT as_of, lookup_table, count(*) AS loans, count(*) FILTER (keyless) AS null_keys,
       count(*) FILTER (NOT keyless AND NOT found) AS unmatched, count(*) FILTER (found) AS matched
FROM searches
WHERE lookup_table != 'legacy_snapshot' OR as_of < '2026-04-15'
GROUP BY ALL
