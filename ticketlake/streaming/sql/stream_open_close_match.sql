WITH updates AS ${distinct_updates}
SELECT o.update_id AS open_update_id, o.ticket_id, o.agency, o.pulled_at AS opened_at, c.update_id AS close_update_id,
       c.pulled_at AS closed_at, date_sub('minute', o.pulled_at, c.pulled_at) AS wait_minutes
FROM (FROM updates WHERE status = 'Open' AND ticket_id IS NOT NULL) o
LEFT JOIN (FROM updates WHERE status = 'Closed') c
    ON c.ticket_id = o.ticket_id AND c.pulled_at BETWEEN o.pulled_at AND o.pulled_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY o.update_id ORDER BY c.pulled_at, c.update_id) = 1
