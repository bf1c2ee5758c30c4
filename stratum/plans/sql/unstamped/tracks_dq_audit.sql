-- Audit of the thirteen track rules and track id uniqueness. Run timestamps (ingested_at, checked_at) are left out.
WITH counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE track_id IS NULL OR track_id = '') AS c0, count(*) FILTER (WHERE artist_name IS NULL OR artist_name = '') AS c1, count(*) FILTER (WHERE genre IS NULL OR genre = '') AS c2, count(*) FILTER (WHERE popularity IS NULL) AS c3, count(*) FILTER (WHERE year IS NULL) AS c4, count(*) FILTER (WHERE popularity < 0 OR popularity > 100) AS c5, count(*) FILTER (WHERE year < 1900 OR year > 2024) AS c6, count(*) FILTER (WHERE duration_ms < 0) AS c7, count(*) FILTER (WHERE duration_ms < 30000 OR duration_ms > 3600000) AS c8, count(*) FILTER (WHERE danceability < 0 OR danceability > 1) AS c9, count(*) FILTER (WHERE energy < 0 OR energy > 1) AS c10, count(*) FILTER (WHERE valence < 0 OR valence > 1) AS c11, count(*) FILTER (WHERE duration_ms < popularity * 1000) AS c12,
         (SELECT count(*) FROM (SELECT track_id FROM music_tracks WHERE track_id IS NOT NULL
                                GROUP BY track_id HAVING count(*) > 1)) AS c13
  FROM music_tracks
), unpivoted AS (
    SELECT total, 0 AS rule_order, 'track_id_missing' AS check_name, c0 AS bad FROM counts UNION ALL SELECT total, 1 AS rule_order, 'artist_name_missing' AS check_name, c1 AS bad FROM counts UNION ALL SELECT total, 2 AS rule_order, 'genre_missing' AS check_name, c2 AS bad FROM counts UNION ALL SELECT total, 3 AS rule_order, 'popularity_null' AS check_name, c3 AS bad FROM counts UNION ALL SELECT total, 4 AS rule_order, 'year_null' AS check_name, c4 AS bad FROM counts UNION ALL SELECT total, 5 AS rule_order, 'popularity_range' AS check_name, c5 AS bad FROM counts UNION ALL SELECT total, 6 AS rule_order, 'year_range' AS check_name, c6 AS bad FROM counts UNION ALL SELECT total, 7 AS rule_order, 'duration_ms_negative' AS check_name, c7 AS bad FROM counts UNION ALL SELECT total, 8 AS rule_order, 'duration_ms_range' AS check_name, c8 AS bad FROM counts UNION ALL SELECT total, 9 AS rule_order, 'danceability_range' AS check_name, c9 AS bad FROM counts UNION ALL SELECT total, 10 AS rule_order, 'energy_range' AS check_name, c10 AS bad FROM counts UNION ALL SELECT total, 11 AS rule_order, 'valence_range' AS check_name, c11 AS bad FROM counts UNION ALL SELECT total, 12 AS rule_order, 'duration_check' AS check_name, c12 AS bad FROM counts UNION ALL SELECT total, 13 AS rule_order, 'unique_track_id' AS check_name, c13 AS bad FROM counts
)
SELECT check_name, CAST(bad AS BIGINT) AS bad_row_count,
       round(CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END, 4) AS bad_row_pct,
       CASE WHEN CASE WHEN total > 0 THEN bad / total * 100.0 ELSE 0.0 END > 5.0 THEN 'FAIL'
            WHEN bad > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM unpivoted ORDER BY rule_order
