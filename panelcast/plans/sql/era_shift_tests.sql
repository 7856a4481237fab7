-- The p-value is one minus the power series of the lower incomplete gamma function.
-- uses: read_incidents
WITH counts AS (
    SELECT dimension, member, count(*) FILTER (year <= 2010) AS count_a, count(*) FILTER (year > 2010) AS count_b
    FROM (
        SELECT year, unnest(['beat', 'primary_type']) AS dimension, unnest([beat, primary_type]) AS member
        FROM read_incidents
    )
    WHERE year BETWEEN 2004 AND 2017 AND member IS NOT NULL
    GROUP BY ALL
),
two_by_two AS (
    SELECT
        *,
        count_a::DOUBLE AS a,
        count_b::DOUBLE AS b,
        sum(count_a) OVER (PARTITION BY dimension) - a AS c,
        sum(count_b) OVER (PARTITION BY dimension) - b AS d
    FROM counts
)
SELECT
    dimension,
    member,
    count_a,
    count_b,
    (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS statistic,
    CASE WHEN statistic = 0 THEN 1 WHEN statistic > 500 THEN 0 ELSE round(1 - list_sum([
        exp((0.5 + n) * ln(statistic / 2) - statistic / 2 - lgamma(1.5 + n)) FOR n IN range(1000)
    ]), 9) + 0 END AS p_value
FROM two_by_two
