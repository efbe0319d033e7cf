"""Query plans: the warehouse build and storage, market questions, quality reports and ingest."""
