"""Models trained on historical loans. Their ``loans`` argument is ``plans.keyed.loan_facts``."""
