-- Tickets with a closing time that is not before their creation, and the whole hours between the two.
SELECT *, date_sub('hour', created_date, closed_date) AS resolution_hours FROM ${tickets}
WHERE closed_date >= created_date
