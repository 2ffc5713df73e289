"""Models trained on historical ERP data and evaluated on held-out rows."""
