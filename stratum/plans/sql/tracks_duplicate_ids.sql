-- Track ids held by two or more raw rows, with row and distinct-payload counts.
SELECT track_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (artist_name, track_name, popularity, year, genre, danceability, energy, key, loudness,
                            mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo,
                            duration_ms, time_signature)) AS BIGINT) AS distinct_payloads
FROM music_tracks WHERE track_id IS NOT NULL
GROUP BY track_id HAVING count(*) > 1
