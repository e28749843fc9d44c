-- The merged minutes with the calendar day of each row.
SELECT *, CAST(ts AS DATE) AS day FROM {all_minute_data}
