"""Data quality audits of the raw tables and the rows dropped during cleaning."""
