"""Circulation reports. Their ``loans`` argument is the result of ``plans.keyed.loan_facts``."""
