"""Sales and purchasing reports over the cleaned documents, with each line counted once."""
