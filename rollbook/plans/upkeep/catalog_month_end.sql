WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', as_of) AS DATE) AS report_month,
           ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь',
            'Октябрь', 'Ноябрь', 'Декабрь'][month(as_of)] AS month_name
    FROM loan_snapshot
    WHERE as_of = last_day(as_of)
      AND last_day(as_of - INTERVAL 2 MONTH) IN (SELECT as_of FROM loan_snapshot)
), inflow_calendar AS (
    SELECT report_month - 1 AS opening_date, last_day(report_month) AS window_end FROM months
)
SELECT report_month, 'cure' AS report,
       replace(status, 'мае', rtrim(lower(month_name), 'ьй') || 'е') AS label,
       month_name || ': ОД' AS heading, count(*) AS row_count,
       CAST(sum(p2_balance) AS DECIMAL(38, 6)) AS amount
FROM (${cure_report_backfill}) JOIN months USING (report_month)
GROUP BY ALL
UNION ALL
SELECT report_month, 'inflow', upper(month_name) || ' ' || year(report_month) || ' (355+356)',
       'Остаток ОД на ' || strftime(report_month - 1, '%d.%m.%Y'), count(opening_balance),
       coalesce(sum(opening_balance), 0)
FROM months LEFT JOIN (${exposure_rows}) ON opening_date = report_month - 1
GROUP BY ALL
