"""Data quality audits that detect missing, late or incorrect data across the layers."""
