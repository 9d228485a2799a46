-- uses: archive_records
SELECT seq AS record_seq, dump_name, file_name, coalesce(fault, 'bad_number') AS reason,
       fault IS NOT NULL AS rejected, record_text
FROM archive_records
WHERE kind = 'record'
  AND (fault IS NOT NULL OR texts['amount'] IS NOT NULL AND numbers['amount'] IS NULL
       OR texts['serving_size'] IS NOT NULL AND numbers['serving_size'] IS NULL)
