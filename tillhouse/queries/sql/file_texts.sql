-- The text of each delivered file.
SELECT file_id, received_at, body AS text FROM feed_files
