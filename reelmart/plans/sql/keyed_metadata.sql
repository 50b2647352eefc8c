-- Metadata snapshots with their file id and stamp.
WITH named AS (FROM media_metadata) FROM ({file_keys})
