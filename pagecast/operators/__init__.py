"""DataFrame operators: ingest, keyed views, reports, requests, sketches and the bot scorer."""
