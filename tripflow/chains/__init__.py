"""End-to-end pipelines from CSV deliveries to published models."""
