WITH RECURSIVE descent(name, root_id, depth) AS (
    SELECT name, name, 0 FROM item_master child ANTI JOIN item_master template ON template.name = child.variant_of
    UNION ALL
    SELECT child.name, root_id, depth + 1 FROM descent JOIN item_master child ON child.variant_of = descent.name
)
SELECT name AS item_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size
FROM item_master
LEFT JOIN descent USING (name)
