-- One member per valid place, numbered in alphabetical order, and the unknown member.
SELECT row_number() OVER (ORDER BY region, state, city, zip_code NULLS FIRST) AS geography_sk, region, state, city,
       zip_code
FROM (SELECT DISTINCT nullif(trim(COLUMNS(*), ' '), '') AS "\0" FROM regions)
WHERE length(region) <= 100 AND length(state) <= 100 AND length(city) <= 100 AND coalesce(length(zip_code), 0) <= 100
  AND [region, state, city, zip_code] IS DISTINCT FROM ['N/A', 'N/A', 'N/A', 'N/A']
UNION ALL
SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A'
