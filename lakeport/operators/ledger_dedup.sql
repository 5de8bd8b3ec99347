SELECT DISTINCT * FROM load_ledger
