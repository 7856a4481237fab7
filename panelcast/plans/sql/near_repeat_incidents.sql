-- uses: read_incidents
WITH located AS (
    SELECT
        incident_id,
        primary_type,
        occurred::DATE AS day,
        CASE WHEN regexp_full_match(x_coordinate, ' *[+-]?\d+ *') THEN try_cast(x_coordinate AS INT)::HUGEINT END AS x,
        CASE WHEN regexp_full_match(y_coordinate, ' *[+-]?\d+ *') THEN try_cast(y_coordinate AS INT)::HUGEINT END AS y
    FROM read_incidents
    WHERE primary_type IS NOT NULL AND occurred IS NOT NULL AND x > 0 AND y > 0
),
pairs AS (
    SELECT
        later.incident_id,
        earlier.incident_id AS earlier_id,
        (later.x - earlier.x) * (later.x - earlier.x) + (later.y - earlier.y) * (later.y - earlier.y) AS square,
        age
    FROM (SELECT *, unnest(range(1, 15))::INT AS age FROM located) AS later
    JOIN located AS earlier ON earlier.primary_type = later.primary_type AND earlier.day = later.day - age
    WHERE square <= 500 * 500
)
SELECT
    incident_id,
    count(earlier_id) AS precursor_cnt,
    first(earlier_id ORDER BY square, age, earlier_id) AS nearest_id,
    sqrt(min(square)) AS distance_feet,
    first(age ORDER BY square, age) AS days_before
FROM located
LEFT JOIN pairs USING (incident_id)
GROUP BY incident_id
