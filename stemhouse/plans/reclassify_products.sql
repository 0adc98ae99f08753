WITH matched AS (
    SELECT variety_id, product, master, kinds.entry_id AS type_id, kinds.entry_text AS type_name,
           families.entry_text AS group_name,
           CASE WHEN contains(product, 'PLANTA MADRE') THEN 1
                WHEN contains(product, 'ENRAIZAMIENTO') THEN 2
                WHEN contains(master, 'PROPAG') THEN 3
                WHEN contains(master, 'POTTED') THEN 4 END AS rule_no
    FROM varieties
    LEFT JOIN products p USING (product_id)
    LEFT JOIN product_masters m ON m.master_id = p.master_id
    LEFT JOIN code_lists kinds ON kinds.list_name = 'product_type' AND kinds.entry_id = m.product_type_id
    LEFT JOIN code_lists families ON families.list_name = 'product_group' AND families.entry_id = p.master_id
)
SELECT variety_id, product,
       CASE rule_no WHEN 1 THEN 'PLANTA MADRE' WHEN 2 THEN 'ENRAIZAMIENTO' ELSE master END AS master,
       CASE WHEN rule_no <= 2 THEN 6 WHEN rule_no > 2 THEN 0 ELSE type_id END AS product_type_id,
       CASE WHEN rule_no <= 2 THEN 'ESQUEJES' WHEN rule_no = 3 THEN 'PROPAGACION'
            WHEN rule_no = 4 THEN 'POTTED' ELSE type_name END AS product_type,
       CASE rule_no WHEN 3 THEN 'PROPAG' WHEN 4 THEN 'POTTED' ELSE group_name END AS product_group,
       rule_no
FROM matched
