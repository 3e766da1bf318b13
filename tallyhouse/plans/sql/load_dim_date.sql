SELECT * FROM added_dates
