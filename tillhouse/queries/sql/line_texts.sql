-- The text of each line, without replays.
SELECT DISTINCT line_id, received_at, payload AS text FROM feed_lines
