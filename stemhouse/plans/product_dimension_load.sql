SELECT p.master_id, master, master_es, master_botanical,
       kinds.entry_id AS product_type_id, kinds.entry_text AS product_type,
       p.product_id, product, codes.entry_text AS product_code, product_es,
       product_es AS product_botanical, variety_id, variety,
       color_id, colors.entry_text AS color, color_group_id, shades.entry_text AS color_group,
       (active IS TRUE)::INTEGER AS active, breeder_tax_id, (tinted IS TRUE)::INTEGER AS tinted,
       owner_name, owner_date, families.entry_text AS product_group,
       CASE WHEN product = 'ROSES SPRAY' THEN 'SPRAY'
            WHEN colors.entry_text = 'RED' THEN 'ROJOS'
            ELSE 'COLORES' END AS color_class
FROM varieties v
LEFT JOIN products p ON p.product_id = v.product_id
LEFT JOIN product_masters m ON m.master_id = p.master_id
LEFT JOIN code_lists kinds ON kinds.list_name = 'product_type' AND kinds.entry_id = m.product_type_id
LEFT JOIN code_lists families ON families.list_name = 'product_group' AND families.entry_id = p.master_id
LEFT JOIN code_lists codes ON codes.list_name = 'product_code' AND codes.entry_id = p.product_id
LEFT JOIN code_lists colors ON colors.list_name = 'color' AND colors.entry_id = color_id
LEFT JOIN code_lists shades ON shades.list_name = 'color_group' AND shades.entry_id = color_group_id
