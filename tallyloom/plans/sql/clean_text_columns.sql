SELECT name AS source_name,
       COLUMNS(['item_code', 'item_name', 'item_group', 'brand', 'description'])
           .replace(chr(65279), '').replace(chr(8239), ' ').replace('₹', 'Rs.').replace('€', 'EUR').replace('£', 'GBP'),
       weight_per_unit, modified
FROM item_master
