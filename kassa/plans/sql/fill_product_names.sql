-- Catalogue with missing names filled with 'Unknown' where the subcategory is known.
SELECT product_id, category, subcategory,
       coalesce(name, CASE WHEN subcategory IS NOT NULL THEN 'Unknown' END) AS name
FROM retail_products
