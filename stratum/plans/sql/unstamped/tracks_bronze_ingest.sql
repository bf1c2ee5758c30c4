-- Raw track rows, every column unchanged. Run timestamps (ingested_at, checked_at) are left out.
SELECT * FROM music_tracks
