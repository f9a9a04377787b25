SELECT * FROM affiliate_dim
