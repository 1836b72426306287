-- Like rows per band of time since the post went up, with each band's exact share rounded to 4 places.
WITH aged AS (
    SELECT epoch_us(l.created_at) - epoch_us(p.created_dat) AS age_us
    FROM likes l JOIN photos p ON p.id = l.photo_id
    WHERE l.created_at IS NOT NULL AND p.created_dat IS NOT NULL
),
banded AS (
    SELECT CASE
               WHEN age_us < 0 THEN 0
               WHEN age_us < 3600 * 1000000::BIGINT THEN 1
               WHEN age_us < 24 * 3600 * 1000000::BIGINT THEN 2
               WHEN age_us < 7 * 24 * 3600 * 1000000::BIGINT THEN 3
               WHEN age_us < 30 * 24 * 3600 * 1000000::BIGINT THEN 4
               ELSE 5
           END AS band_order
    FROM aged
),
bands(age_band, band_order) AS (
    VALUES ('before post', 0), ('first hour', 1), ('first day', 2), ('first week', 3), ('first month', 4), ('later', 5)
),
counted AS (
    SELECT b.age_band, b.band_order, (SELECT count(*) FROM banded x WHERE x.band_order = b.band_order) AS like_rows
    FROM bands b
)
SELECT age_band,
       CAST(band_order AS BIGINT) AS band_order,
       CAST(like_rows AS BIGINT) AS like_rows,
       CASE WHEN sum(like_rows) OVER () = 0 THEN NULL
            ELSE CAST((2 * like_rows * 10000 + sum(like_rows) OVER ()) // (2 * sum(like_rows) OVER ()) AS DOUBLE) / 10000
       END AS share
FROM counted
