-- uses: beat_weeks
SELECT beat, row_number() OVER (PARTITION BY beat ORDER BY corr DESC, peer_beat)::INT AS rank, peer_beat, corr
FROM (
    SELECT a.beat, b.beat AS peer_beat, round(corr(a.incident_cnt, b.incident_cnt), 9) + 0 AS corr
    FROM beat_weeks AS a
    JOIN beat_weeks AS b ON a.monday = b.monday AND a.beat <> b.beat
    GROUP BY a.beat, b.beat
    HAVING var_pop(a.incident_cnt) > 0 AND var_pop(b.incident_cnt) > 0
)
QUALIFY rank <= 5
