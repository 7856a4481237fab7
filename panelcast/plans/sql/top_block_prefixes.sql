-- uses: read_incidents
SELECT row_number() OVER (ORDER BY incident_cnt DESC, block_prefix)::INT AS rank, *
FROM (
    SELECT block[1:5] AS block_prefix, count(*) AS incident_cnt
    FROM read_incidents
    WHERE year BETWEEN 2018 AND 2020 AND block IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
