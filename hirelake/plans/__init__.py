"""Silver and gold views, and the one-row-per-job records derived from them."""
