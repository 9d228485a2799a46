-- uses: logged_hits
SELECT query_text, fdc_id, count(*) AS n_occurrences, count(DISTINCT field)::INTEGER AS n_fields
FROM (SELECT query_text, fdc_id, field FROM logged_hits WHERE n_slots > 1
      GROUP BY query_text, fdc_id, field, pos - slot, n_slots HAVING count(*) = n_slots)
GROUP BY ALL
