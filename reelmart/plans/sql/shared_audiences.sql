-- The pairs of videos with at least five viewers in common.
FROM ({audience_pairs}) WHERE shared_viewers >= 5
