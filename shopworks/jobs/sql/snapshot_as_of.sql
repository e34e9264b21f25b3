SELECT * FROM load_history
WHERE valid_from <= TIMESTAMP '2024-06-30 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-06-30 00:00:00')
