"""DataFrame → DataFrame operators: cleaning, catalog shaping and merges,
catalog reports, landing-folder reports, fetch bookkeeping and spatial joins."""
