"""The warehouse: raw tables cleaned into Silver, aggregated into Gold and published per role."""
