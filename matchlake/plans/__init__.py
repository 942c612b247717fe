"""Multi-step jobs that plan the crawl and keep the stored tables up to date."""
