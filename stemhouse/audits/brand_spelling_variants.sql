-- DuckDB upper-cases letter by letter, so the sharp s is spelt out as Unicode's full rules do.
WITH spellings AS (
    SELECT brand, nfc_normalize(upper(replace(trim(brand, ' '), 'ß', 'SS'))) AS brand_key,
           count(*) AS row_count
    FROM movements
    WHERE brand IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(brand) OVER (PARTITION BY brand_key ORDER BY row_count DESC, brand) AS preferred,
       (SELECT min(entry_id) FROM code_lists WHERE list_name = 'brand' AND entry_text = brand) AS brand_id
FROM spellings
WHERE brand_key <> ''
QUALIFY count(*) OVER (PARTITION BY brand_key) > 1
