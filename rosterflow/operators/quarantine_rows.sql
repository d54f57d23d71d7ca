SELECT * FROM quarantine_feed
