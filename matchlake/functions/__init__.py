"""Column expressions for parsing the site's text, dates, packed scores and HTML."""
