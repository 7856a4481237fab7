-- uses: weekly_categories
SELECT
    feature,
    category,
    count(*) AS row_cnt,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM weekly_categories
GROUP BY feature, category
