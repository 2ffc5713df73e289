"""Join staged documents with their articles, families and accounts into wide tables for sales and purchases."""
