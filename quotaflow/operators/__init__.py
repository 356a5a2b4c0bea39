"""DataFrame-to-DataFrame operators: commission rules, reports, checks and row cleaning."""
