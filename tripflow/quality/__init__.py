"""Declarative data quality checks, a pre-publish gate, and audits of dropped and retained rows."""
