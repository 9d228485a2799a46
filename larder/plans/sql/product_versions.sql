SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY publication_date NULLS FIRST, fdc_id) AS version_no
FROM (SELECT ltrim(regexp_replace(gtin_upc, '[\t-\r\x85\pZ-]', '', 'g'), '0') AS barcode,
             fdc_id, description, publication_date
      FROM branded_food JOIN food USING (fdc_id))
WHERE regexp_full_match(barcode, '[0-9]+')
