"""Star schema models, with full builds and incremental updates."""
