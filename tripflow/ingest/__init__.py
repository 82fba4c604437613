"""Ingestion of deliveries into a database, the lake and the warehouse, plus lake maintenance."""
