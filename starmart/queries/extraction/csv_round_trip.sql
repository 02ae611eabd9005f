SELECT id, nullif(COLUMNS(* EXCLUDE id), '') FROM secondary_customers
