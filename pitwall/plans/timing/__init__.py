"""Position, lap and lap enrichment jobs built on the decoded topics."""
