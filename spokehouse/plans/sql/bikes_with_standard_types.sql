-- uses: bike_type_labels
SELECT b.* REPLACE (l.label AS bike_type) FROM bikes b LEFT JOIN bike_type_labels l ON l.bike_type = b.bike_type
