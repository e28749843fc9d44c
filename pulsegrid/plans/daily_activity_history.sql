WITH uploads AS (
    SELECT * FROM daily_activity_syncs
    QUALIFY row_number() OVER (PARTITION BY id, activity_date, synced_at
        ORDER BY sync_id DESC, is_deleted DESC, total_steps DESC NULLS LAST, active_minutes DESC NULLS LAST,
            calories DESC NULLS LAST) = 1),
states AS (
    SELECT id, activity_date, synced_at, is_deleted, total_steps, active_minutes, calories,
        CASE WHEN is_deleted THEN 'deleted' ELSE concat_ws('/', coalesce(total_steps::VARCHAR, '-'),
            coalesce(active_minutes::VARCHAR, '-'), coalesce(calories::VARCHAR, '-')) END AS state
    FROM uploads),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id, activity_date ORDER BY synced_at)),
spans AS (
    SELECT *, lead(synced_at) OVER (PARTITION BY id, activity_date ORDER BY synced_at) AS valid_to FROM changes)
SELECT id, activity_date, total_steps, active_minutes, calories, synced_at AS valid_from, valid_to
FROM spans WHERE NOT is_deleted
