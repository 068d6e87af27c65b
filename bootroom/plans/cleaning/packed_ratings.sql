-- The input with its 44 ratings as one comma-joined column.
SELECT
    COLUMNS(lambda name: name NOT IN ($RATINGS)),
    array_to_string([coalesce(rating::VARCHAR, '') FOR rating IN [*COLUMNS([$RATINGS])]], ',') AS ratings
FROM $input
