"""DataFrame operators over the domain tables, grouped by concern."""
