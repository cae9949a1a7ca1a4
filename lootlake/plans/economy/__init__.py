"""The resource ledger, inventories and trades."""
