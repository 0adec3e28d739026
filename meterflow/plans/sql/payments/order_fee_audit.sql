SELECT * EXCLUDE (credit) FROM {{order_pricing}} WHERE difference <> 0
