SELECT sku, on_demand_rate, rate_rows FROM capacity_rates
