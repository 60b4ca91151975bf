-- The upload that counts for each path.
SELECT * FROM workbook_files QUALIFY file_id = max(file_id) OVER (PARTITION BY file_path)
