SELECT ticket_id, status, closed_date, kept_ticket_id, kept_closed_date, group_rows FROM ${ranked_tickets}
WHERE rank_no > 1
