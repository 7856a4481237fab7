-- uses: read_incidents, read_bars
WITH counts AS (
    SELECT
        'incidents' AS table_name,
        unnest(['occurred_at', 'block', 'primary_type', 'arrest', 'beat', 'incident_year']) AS column_name,
        count(*) AS total_rows,
        unnest([
            count(occurred_at), count(block), count(primary_type), count(arrest), count(beat), count(incident_year)
        ]) AS filled,
        unnest([
            count(occurred), count(block), count(primary_type), count(arrested),
            count(*) FILTER (regexp_full_match(beat, '\d+')), count(year)
        ]) AS readable
    FROM read_incidents
    UNION ALL
    SELECT
        'service_requests',
        unnest(['request_number', 'received_date']),
        count(*),
        unnest([count(request_number), count(received_date)]),
        unnest([
            count(request_number),
            count(try_strptime(received_date, '%m/%d/%Y'))
                FILTER (regexp_full_match(received_date, '\d\d/\d\d/\d{4}') AND received_date[7:10] <> '0000')
        ])
    FROM service_requests
    UNION ALL
    SELECT 'trade_bars', column_name, (SELECT count(*) FROM trade_bars), filled, readable
    FROM (SELECT count(COLUMNS(*)) FROM trade_bars) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    JOIN (
        FROM (SELECT count(COLUMNS(* EXCLUDE (time_stamp))), count(year + month) AS time_stamp FROM read_bars)
        UNPIVOT (readable FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
)
SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows, filled - readable AS unreadable_rows
FROM counts
