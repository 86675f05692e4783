-- current_order_outcomes: once every window has closed and late data is folded back, the stream's current view equals the batch cleanse
SELECT * FROM basic_tagged
