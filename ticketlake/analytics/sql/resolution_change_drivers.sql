WITH yearly AS (
    SELECT [agency] AS who, year(created_date) AS report_year, [problem] AS what, count(*) AS n,
           avg(date_sub('hour', created_date, closed_date)) AS mean
    FROM ${kept_tickets} WHERE created_date IS NOT NULL AND closed_date IS NOT NULL GROUP BY ALL
),
later AS (SELECT *, n / sum(n) OVER (PARTITION BY who, report_year) AS share FROM yearly),
earlier AS (SELECT * REPLACE (report_year + 1 AS report_year) FROM later),
compared AS (SELECT who, report_year FROM later INTERSECT SELECT who, report_year FROM earlier)
SELECT who[1] AS agency, report_year, what[1] AS problem, coalesce(l.n, 0) AS dated_rows,
       coalesce(e.n, 0) AS prior_rows, l.mean AS avg_hours, e.mean AS prior_avg_hours,
       (coalesce(l.share, 0) - coalesce(e.share, 0)) * coalesce((l.mean + e.mean) / 2, l.mean, e.mean) AS mix_hours,
       coalesce((l.mean - e.mean) * (l.share + e.share) / 2, 0) AS speed_hours
FROM later l FULL JOIN earlier e USING (who, report_year, what) JOIN compared USING (who, report_year)
