-- The ticket closed last of each incident.
SELECT * EXCLUDE (rank_no, group_rows, kept_ticket_id, kept_closed_date) FROM ${ranked_tickets} WHERE rank_no = 1
