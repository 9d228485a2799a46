-- uses: logged_hits
SELECT query_text, field, fdc_id FROM logged_hits
WHERE field IN ('description', 'ingredients')
GROUP BY query_text, field, fdc_id, n_slots HAVING count(DISTINCT slot) = n_slots
