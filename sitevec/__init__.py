"""sitevec: company-website embedding ingest and search, written as Spark jobs.

The package turns uploaded company lists into keyed vector and metadata tables:
it parses the uploaded CSV files, cleans websites, sizes and locations, attaches
each site's fetched page, extracts and filters its text, caps it to a token
budget, embeds it, shortens and normalises the vector, and upserts the keyed
stores, which it can then search by similarity.  Every step is a DataFrame
transformation; the page fetcher, tokenizer vocabulary and embedding model are
supplied by the caller.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
