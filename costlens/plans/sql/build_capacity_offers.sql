SELECT * FROM capacity_offers
