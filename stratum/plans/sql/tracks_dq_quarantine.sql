-- Track rows that failed or stayed unknown under the row rules, with the rules broken.
WITH tagged AS (
  SELECT *,
         NOT (track_id IS NULL OR track_id = '' OR artist_name IS NULL OR artist_name = ''
              OR genre IS NULL OR genre = '' OR popularity IS NULL OR year IS NULL
              OR popularity < 0 OR popularity > 100 OR year < 1900 OR year > 2024
              OR duration_ms < 0 OR duration_ms < 30000 OR duration_ms > 3600000
              OR danceability < 0 OR danceability > 1 OR energy < 0 OR energy > 1
              OR valence < 0 OR valence > 1 OR duration_ms < popularity * 1000) AS ok
  FROM music_tracks
), silver AS (
  SELECT artist_name, track_name, track_id, CAST(popularity AS INTEGER) AS popularity, year, genre,
         danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
         liveness, valence, tempo, CAST(duration_ms AS INTEGER) AS duration_ms, time_signature,
         duration_ms / 60000.0 AS duration_min
  FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY _c0) AS rn FROM tagged WHERE ok
  )
  WHERE rn = 1 AND track_id IS NOT NULL AND popularity IS NOT NULL AND artist_name IS NOT NULL
)
SELECT _c0, artist_name, track_name, track_id, popularity, year, genre, danceability, energy, key, loudness,
       mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature,
       CASE WHEN ok = false THEN 'failed' ELSE 'unknown' END AS dq_status,
       list_filter([
         CASE WHEN track_id IS NULL OR track_id = '' THEN 'track_id_missing' END,
         CASE WHEN artist_name IS NULL OR artist_name = '' THEN 'artist_name_missing' END,
         CASE WHEN genre IS NULL OR genre = '' THEN 'genre_missing' END,
         CASE WHEN popularity IS NULL THEN 'popularity_null' END,
         CASE WHEN year IS NULL THEN 'year_null' END,
         CASE WHEN popularity < 0 OR popularity > 100 THEN 'popularity_range' END,
         CASE WHEN year < 1900 OR year > 2024 THEN 'year_range' END,
         CASE WHEN duration_ms < 0 THEN 'duration_ms_negative' END,
         CASE WHEN duration_ms < 30000 OR duration_ms > 3600000 THEN 'duration_ms_range' END,
         CASE WHEN danceability < 0 OR danceability > 1 THEN 'danceability_range' END,
         CASE WHEN energy < 0 OR energy > 1 THEN 'energy_range' END,
         CASE WHEN valence < 0 OR valence > 1 THEN 'valence_range' END,
         CASE WHEN duration_ms < popularity * 1000 THEN 'duration_check' END
       ], lambda x: x IS NOT NULL) AS failed_checks
FROM tagged WHERE ok IS NOT true
