-- Bridge rows missing a post or a tag.
SELECT photo_id, tag_id FROM photo_tags WHERE photo_id IS NULL OR tag_id IS NULL
