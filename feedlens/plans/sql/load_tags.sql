-- Every hashtag row as stored.
SELECT id, tag_name, created_at FROM tags
