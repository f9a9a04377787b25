SELECT * FROM declines
