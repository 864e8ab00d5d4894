SELECT
    stop_id, stop_name,
    CASE WHEN regexp_full_match(COLUMNS('stop_(lat|lon)'), ' *[+-]?[0-9]{1,18}(\.[0-9]*)?([eE][+-]?[0-9]+)? *')
        THEN try_cast(trim(COLUMNS('stop_(lat|lon)')) AS DOUBLE) END AS 'stop_\1',
    municipality, wheelchair_boarding
FROM stops
