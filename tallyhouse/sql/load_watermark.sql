-- The latest order date that any load has taken in.
SELECT coalesce(max(last_load_date), TIMESTAMP '1900-01-01') AS mark FROM load_tracker
