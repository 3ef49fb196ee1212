"""Data quality checks that detect issues in the extracts and measure their impact on reports."""
