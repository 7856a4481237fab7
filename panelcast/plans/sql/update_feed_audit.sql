SELECT
    published_at,
    count(*) AS message_cnt,
    count(*) - count(DISTINCT update_id) AS copy_cnt,
    count(DISTINCT update_id) - count(*) FILTER (wins) AS superseded_cnt,
    count(*) FILTER (wins AND NOT withdrawn AND is_known) AS replaced_cnt,
    count(*) FILTER (wins AND NOT withdrawn AND NOT is_known) AS added_cnt,
    count(*) FILTER (wins AND withdrawn AND is_known) AS removed_cnt,
    count(*) FILTER (wins AND withdrawn AND NOT is_known) AS unknown_withdrawal_cnt
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY incident_id ORDER BY published_at DESC, update_id DESC) = 1 AS wins,
        incident_id IN (SELECT incident_id FROM incidents) AS is_known
    FROM incident_updates
)
GROUP BY published_at
