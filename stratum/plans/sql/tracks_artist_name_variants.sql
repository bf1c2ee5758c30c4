-- Artist names that differ only by case or surrounding spaces: spellings and rows per folded name.
WITH spellings AS (
  SELECT lower(trim(artist_name)) AS folded_name, artist_name, count(*) AS rows
  FROM music_tracks WHERE artist_name IS NOT NULL
  GROUP BY lower(trim(artist_name)), artist_name
)
SELECT folded_name, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(rows) AS BIGINT) AS rows
FROM spellings GROUP BY folded_name HAVING count(*) > 1
