"""Sources: stored tables, the twelve-column extract contract, CSV extracts and the landing manifest."""
