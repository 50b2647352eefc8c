-- Engagement snapshots with their file id and stamp.
WITH named AS (FROM media_engagement) FROM ({file_keys})
