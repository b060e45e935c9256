SELECT
    *,
    CASE WHEN regexp_full_match(stop_lat, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(stop_lat AS DOUBLE)) THEN try_cast(stop_lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(stop_lon, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(stop_lon AS DOUBLE)) THEN try_cast(stop_lon AS DOUBLE) END AS lon,
    coalesce(location_type, '') IN ('', '0') AS is_boarding
FROM stops
