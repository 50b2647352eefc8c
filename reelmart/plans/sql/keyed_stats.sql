-- Statistics snapshots with their file id and stamp.
WITH named AS (FROM media_stats) FROM ({file_keys})
