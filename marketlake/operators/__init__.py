"""Market questions over the canonical tables, as lazy DataFrame plans."""
