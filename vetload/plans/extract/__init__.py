"""Extract the sales fact from the billing tables, with one row per distinct service line."""
