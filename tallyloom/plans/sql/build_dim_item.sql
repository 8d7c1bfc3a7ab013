SELECT item_key, name AS item_id, item_code, item_name, item_group, brand,
       COLUMNS('^(is_.*)_item$') = 1 AS '\1',
       valuation_method, weight_per_unit, COLUMNS('_uom$'), ifnull(variant_of, '') AS variant_of
FROM numbered_items
