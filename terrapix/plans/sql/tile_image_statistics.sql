-- Band statistics over all pixels of the latest valid tiles of each survey.
WITH latest AS (
    SELECT DISTINCT * FROM tile_records QUALIFY ingested_at IS NOT DISTINCT FROM max(ingested_at) OVER (PARTITION BY path, record_no)
), bands AS (
    SELECT left(split_part(path, '/', -1), 6) AS survey, unnest([{b: 'red', v: red}, {b: 'green', v: green}, {b: 'blue', v: blue}]) AS x
    FROM latest WHERE len(red) = 1024 AND len(green) = 1024 AND len(blue) = 1024
), pixels AS (
    SELECT survey, x.b AS band, unnest(x.v)::DOUBLE AS v FROM bands
)
SELECT survey, band, count(*) // 1024 AS n_tiles, count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
    avg(v) FILTER (NOT isnan(v)) AS mean, stddev_pop(v) FILTER (NOT isnan(v)) AS std,
    min(v) FILTER (NOT isnan(v)) AS low, max(v) FILTER (NOT isnan(v)) AS high
FROM pixels GROUP BY ALL
