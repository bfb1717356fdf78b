WITH periods AS ${ticket_status_history}
SELECT a.agency AS from_agency, a.status AS from_status, b.agency AS to_agency, b.status AS to_status,
       count(*) AS move_count, count(DISTINCT a.ticket_id) AS ticket_count,
       avg(epoch(b.valid_from - a.valid_from) / 3600) AS avg_wait_hours
FROM periods a JOIN periods b ON b.ticket_id = a.ticket_id AND b.period_no = a.period_no + 1
GROUP BY ALL
