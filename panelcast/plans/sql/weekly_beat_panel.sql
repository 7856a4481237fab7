-- uses: weekly_cells
SELECT
    *,
    CASE WHEN row_number() OVER (series ORDER BY year, week) <= 8 THEN 'short_history'
        WHEN row_number() OVER (series ORDER BY year DESC, week DESC) = 1 THEN 'no_label'
        WHEN complaint_cnt IS NULL THEN 'no_requests'
        ELSE 'usable' END AS status
FROM weekly_cells
WINDOW series AS (PARTITION BY beat, violent)
