-- uses: product_versions
SELECT barcode, fdc_id, description, publication_date, count(*) OVER (PARTITION BY barcode) AS n_versions,
       min(publication_date) OVER (PARTITION BY barcode) AS first_published
FROM product_versions
QUALIFY version_no = n_versions
