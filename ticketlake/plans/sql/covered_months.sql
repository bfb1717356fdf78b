-- The months that the lake covers on 2026-03-15.
SELECT month::DATE AS file_month FROM generate_series(DATE '2020-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) t(month)
