"""Models and reports: staging, facts, marts, ad-hoc reports, ingestion and layouts."""
