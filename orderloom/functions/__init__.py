"""Column functions that clean manually entered names, ids, numbers and dates."""
