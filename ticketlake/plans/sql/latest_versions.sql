-- The current state of each re-pulled ticket.
SELECT * FROM request_updates WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY pulled_at DESC, update_id DESC) = 1
