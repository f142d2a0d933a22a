-- Each raw type label with its harmonised form.
SELECT DISTINCT
    bike_type,
    if(
        regexp_matches(lower(bike_type), 'e-bike|electrique'),
        'Electrique',
        coalesce(array_to_string(list_transform(
            regexp_extract_all(bike_type, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
            lambda piece: if(regexp_matches(piece, '[\p{L}\p{Nd}]'), upper(piece[1]) || lower(piece[2:]), piece)
        ), ''), '')
    ) AS label
FROM bikes
WHERE bike_type IS NOT NULL
