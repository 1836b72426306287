-- Tags whose liked posts have the highest mean distinct likers, compared after exact rounding to 4 decimals.
WITH pl AS (SELECT photo_id, COUNT(DISTINCT user_id) AS n FROM likes WHERE photo_id IS NOT NULL GROUP BY photo_id),
tp AS (SELECT DISTINCT tag_id, photo_id FROM photo_tags),
m AS (
  SELECT t.id AS tag_id, t.tag_name, SUM(pl.n) AS s, COUNT(*) AS c
  FROM tags t JOIN tp ON tp.tag_id = t.id JOIN pl ON pl.photo_id = tp.photo_id GROUP BY t.id, t.tag_name),
r AS (SELECT tag_id, tag_name, (2 * s * 10000 + c) // (2 * c) AS k FROM m)
SELECT tag_id, tag_name FROM r WHERE k = (SELECT MAX(k) FROM r)
