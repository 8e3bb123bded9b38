SELECT deal_id, branch_id, as_of, nominal_balance, booked_balance FROM (${snapshot_principal})
