SELECT * FROM state_feed
