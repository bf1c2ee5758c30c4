-- Per genre, artists ranked by mean Silver popularity, top three ranks.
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
), per_artist AS (
  SELECT genre, artist_name, avg(popularity) AS avg_popularity, CAST(count(*) AS BIGINT) AS track_count
  FROM silver GROUP BY genre, artist_name
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY genre ORDER BY avg_popularity DESC) AS INTEGER) AS popularity_rank
  FROM per_artist
)
SELECT * FROM ranked WHERE popularity_rank <= 3
