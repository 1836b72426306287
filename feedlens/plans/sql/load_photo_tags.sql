-- Every post-to-hashtag link as stored.
SELECT photo_id, tag_id FROM photo_tags
