WITH spells AS (${delinquency_episodes}),
cures AS (
    SELECT cure_date, max_dpd AS dpd,
           EXISTS (FROM spells AS later
                   WHERE later.deal_id = spells.deal_id AND later.branch_id = spells.branch_id
                     AND later.start_date - spells.cure_date BETWEEN 1 AND 30) AS relapsed
    FROM spells
    WHERE cure_date + 30 <= (SELECT max(as_of) FROM (${source_readings}))
)
SELECT *, relapses / cures AS relapse_rate
FROM (SELECT CAST(date_trunc('month', cure_date) AS DATE) AS cure_month,
             ${threshold_reached} AS threshold,
             count(*) AS cures, count(*) FILTER (relapsed) AS relapses
      FROM cures
      GROUP BY ALL)
