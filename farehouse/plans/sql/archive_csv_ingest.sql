-- Each archived line's status, and its trip if it is well formed.
WITH lines AS (
    SELECT line_id, [trim(f, E' \t\r') FOR f IN string_split(line_text, ',')] AS fields
    FROM trip_archive_lines
),
cells AS (
    SELECT
        line_id,
        unnest(fields) AS text,
        generate_subscripts(fields, 1) AS place,
        unnest([
            'vendor_id', 'pickup_ts', 'dropoff_ts', 'pu_location_id', 'do_location_id',
            'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
            'tolls_amount', 'improvement_surcharge', 'total_amount', 'payment_type'
        ]) AS name
    FROM lines
    WHERE len(fields) = 15
),
faults AS (
    SELECT line_id, arg_min(name, place) AS leftmost
    FROM cells
    WHERE text <> '' AND CASE
        WHEN suffix(name, '_ts')
            THEN len(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR = text
        WHEN suffix(name, '_id')
            THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN name = 'payment_type'
            THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        ELSE regexp_full_match(text, '-?\d+(\.\d+)?')
    END IS NOT TRUE
    GROUP BY line_id
),
judged AS (
    SELECT
        line_id, leftmost,
        CASE
            WHEN fields IS NULL OR fields = [''] THEN 'blank'
            WHEN lower(fields[1]) = 'vendorid' AND strlen(fields[1]) = 8 THEN 'header'
            WHEN len(fields) <> 15 THEN 'field_count'
            WHEN leftmost IS NOT NULL THEN 'bad_value'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', [nullif(f, '') FOR f IN fields], NULL) AS v
    FROM lines LEFT JOIN faults USING (line_id)
)
SELECT
    line_id, status,
    if(status = 'bad_value', leftmost, NULL) AS bad_column,
    v[1]::BIGINT AS vendor_id,
    v[2]::TIMESTAMP AS pickup_ts,
    v[3]::TIMESTAMP AS dropoff_ts,
    v[4]::BIGINT AS pu_location_id,
    v[5]::BIGINT AS do_location_id,
    v[6]::DOUBLE AS passenger_count,
    v[7]::DOUBLE AS trip_distance,
    v[8]::DOUBLE AS fare_amount,
    v[9]::DOUBLE AS extra,
    v[10]::DOUBLE AS mta_tax,
    v[11]::DOUBLE AS tip_amount,
    v[12]::DOUBLE AS tolls_amount,
    v[13]::DOUBLE AS improvement_surcharge,
    v[14]::DOUBLE AS total_amount,
    v[15]::INTEGER AS payment_type
FROM judged
