-- The lake with each re-pulled ticket replaced by its latest version.
WITH latest AS ${latest_versions}
SELECT *, 'kept' AS merge_action FROM landed_requests ANTI JOIN latest USING (unique_key)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, pulled_at), date_trunc('month', coalesce(created_date, pulled_at))::DATE AS file_month,
       CASE WHEN unique_key IN (SELECT unique_key FROM landed_requests)
           THEN 'updated' ELSE 'inserted' END AS merge_action
FROM latest
