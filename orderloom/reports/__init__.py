"""KPIs, dashboard datasets and sales analyses, from live sources or from a stored warehouse."""
