-- The landed rows under the warehouse's column names.
SELECT * RENAME (unique_key AS ticket_id, complaint_type AS problem, descriptor AS problem_detail,
                 descriptor_2 AS additional_details)
FROM landed_requests
