"""Build baskets from purchase lines and derive item statistics from them."""
