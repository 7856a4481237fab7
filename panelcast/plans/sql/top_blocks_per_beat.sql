-- uses: read_incidents
SELECT
    beat,
    row_number() OVER (PARTITION BY beat ORDER BY count(*) DESC, block)::INT AS rank,
    block,
    count(*) AS incident_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY beat) AS share
FROM read_incidents
WHERE year BETWEEN 2018 AND 2020 AND beat IS NOT NULL AND block IS NOT NULL
GROUP BY beat, block
QUALIFY rank <= 10
