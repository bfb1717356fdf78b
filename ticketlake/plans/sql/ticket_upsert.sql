SELECT unique_key, merge_action, file_month, created_date, closed_date, agency, complaint_type, status,
       resolution_action_updated_date
FROM ${merged_lake}
