-- Report period, sweep date, month key and labels of every import work date.
WITH d AS (SELECT DISTINCT CAST(work_of_date AS DATE) AS run_date FROM import_headers),
p AS (SELECT run_date, CAST(date_trunc('month', run_date) - INTERVAL 2 MONTH AS DATE) AS period_start FROM d)
SELECT run_date, period_start,
       CAST(last_day(period_start) AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND AS period_end,
       make_date(year(run_date), month(run_date), 3) AS sweep_date,
       CAST(month(period_start) * 10000 + year(period_start) AS INTEGER) AS period_key,
       strftime(period_start, '%B') || CAST(year(period_start) AS VARCHAR) AS month_label,
       CAST(year(period_start) AS VARCHAR) || ' ' || strftime(period_start, '%B') || '_'
           || strftime(make_date(year(run_date), month(run_date), 3), '%Y%m%d') AS run_label
FROM p
