SELECT * FROM valid_feed
