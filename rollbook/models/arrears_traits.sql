-- The traits that arrears_behaviour_segments clusters on.
SELECT deal_id, branch_id, least(count(*) / 4, 1) AS frequency,
       least(sum(observed_days) / 90, 1) AS duration, least(max(max_dpd) / 180, 1) AS depth
FROM (${delinquency_episodes})
GROUP BY deal_id, branch_id
