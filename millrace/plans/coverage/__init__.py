"""Monthly benefit fund headcounts, from API pages and landed reports to curated totals."""
