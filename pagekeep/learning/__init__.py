"""Machine learning models that help curators decide what to crawl and flag unreliable content."""
