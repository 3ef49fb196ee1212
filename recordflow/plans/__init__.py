"""The keyed and strict cleaning rules for lending records, as lazy plans over raw string tables."""
