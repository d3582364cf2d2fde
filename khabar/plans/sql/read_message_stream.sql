-- The broker log as read from the earliest offset, copies included.
SELECT topic AS source, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS ts, value FROM headline_messages
