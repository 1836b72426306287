-- Each follow row answering a strictly earlier follow row in the opposite direction.
SELECT f.follower_id AS user_id, f.followee_id AS other_user_id, f.created_at AS followed_back_at,
       g.follower_id AS first_follower_id, g.followee_id AS first_followee_id, g.created_at AS first_followed_at
FROM follows f JOIN follows g
  ON g.follower_id = f.followee_id AND g.followee_id = f.follower_id AND g.created_at < f.created_at
