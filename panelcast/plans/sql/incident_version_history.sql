WITH records AS (
    SELECT
        incident_id,
        update_id,
        published_at,
        withdrawn,
        [
            case_number, occurred_at, block, offense_code, primary_type, description, premises, arrest, domestic, beat,
            district, ward, community_area, offense_class, x_coordinate, y_coordinate, incident_year, updated_on
        ] AS texts
    FROM (SELECT false AS withdrawn, * FROM incidents UNION ALL BY NAME SELECT DISTINCT * FROM incident_updates)
),
compared AS (
    SELECT
        *,
        (count(update_id) OVER history)::INT AS version_no,
        NOT lag(withdrawn, 1, true) OVER history AS was_present,
        lag(texts) OVER history AS earlier_texts,
        lead(published_at) OVER history AS valid_to
    FROM records
    WINDOW history AS (PARTITION BY incident_id ORDER BY published_at NULLS FIRST, update_id)
)
SELECT
    incident_id,
    version_no,
    update_id,
    CASE WHEN update_id IS NULL THEN 'exported' WHEN withdrawn THEN if(was_present, 'removed', 'void')
        ELSE if(was_present, 'replaced', 'added') END AS change,
    published_at AS valid_from,
    valid_to,
    CASE WHEN change = 'replaced' THEN [
        name FOR name, place IN [
            'case_number', 'occurred_at', 'block', 'offense_code', 'primary_type', 'description', 'premises', 'arrest',
            'domestic', 'beat', 'district', 'ward', 'community_area', 'offense_class', 'x_coordinate', 'y_coordinate',
            'incident_year', 'updated_on'
        ] IF texts[place] IS DISTINCT FROM earlier_texts[place]
    ] END AS changed_columns
FROM compared
