"""Data quality: the rule audit, warehouse checks, source profiles and the quarantine."""
