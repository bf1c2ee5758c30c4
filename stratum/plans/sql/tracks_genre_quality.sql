-- Pass / fail / unknown counts of the thirteen track rules per raw genre value.
WITH tagged AS (
  SELECT *,
         NOT (track_id IS NULL OR track_id = '' OR artist_name IS NULL OR artist_name = ''
              OR genre IS NULL OR genre = '' OR popularity IS NULL OR year IS NULL
              OR popularity < 0 OR popularity > 100 OR year < 1900 OR year > 2024
              OR duration_ms < 0 OR duration_ms < 30000 OR duration_ms > 3600000
              OR danceability < 0 OR danceability > 1 OR energy < 0 OR energy > 1
              OR valence < 0 OR valence > 1 OR duration_ms < popularity * 1000) AS ok
  FROM music_tracks
)
SELECT genre, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE ok IS NULL) AS BIGINT) AS unknown_rows,
       count(*) FILTER (WHERE NOT ok) / count(*) * 100.0 AS failed_pct
FROM tagged GROUP BY genre
