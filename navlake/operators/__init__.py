"""DataFrame operators over holdings, listings, mappings, catalog and ledger."""
