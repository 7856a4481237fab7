-- uses: beat_year_grid, beat_correlations
WITH RECURSIVE links AS (
    SELECT unnest([beat_a, beat_b]) AS beat, unnest([beat_b, beat_a]) AS other FROM beat_correlations WHERE corr >= 0.95
),
reached AS (
    SELECT beat, beat AS other FROM beat_year_grid
    UNION
    SELECT reached.beat, links.other FROM reached JOIN links ON links.beat = reached.other
)
SELECT
    beat,
    (SELECT count(*) FROM links WHERE links.beat = reached.beat) AS link_cnt,
    first(other ORDER BY other::HUGEINT, other) AS group_beat,
    count(*) AS group_size
FROM reached
GROUP BY beat
