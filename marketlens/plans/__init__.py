"""End-to-end jobs: trade surveillance, quote ETL and their reference SQL."""
