SELECT * FROM partner_dim
