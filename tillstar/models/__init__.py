"""Customer, demand and product catalogue models trained on the star schema."""
