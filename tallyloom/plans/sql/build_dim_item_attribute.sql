WITH assigned AS (
    SELECT parent AS item_code, attribute, attribute_value, numeric_values = 1 AS is_numeric, from_range, to_range,
           increment
    FROM item_variant_attribute
)
SELECT row_number() OVER (ORDER BY assigned) AS attribute_key, *
FROM assigned
