"""Data quality audits that show what a load would silently coerce, drop, duplicate or attribute to the wrong person."""
