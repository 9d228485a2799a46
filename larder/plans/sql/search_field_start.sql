-- uses: logged_hits
SELECT query_text, fdc_id, field FROM logged_hits WHERE pos = slot
GROUP BY query_text, fdc_id, field, n_slots HAVING count(*) = n_slots
