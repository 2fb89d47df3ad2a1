"""DataFrame operators of the ratings jobs, grouped by concern."""
