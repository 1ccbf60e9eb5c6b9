"""DataFrame transformations that make up the crawl and report jobs."""
