"""Column expressions for paths, hours, links, report cells and markup."""
