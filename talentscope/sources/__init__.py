"""Reading feeds and code lists, writing conformed tables."""
