SELECT * FROM collapsed_feed
