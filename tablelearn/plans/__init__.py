"""Whole jobs over a folder of tables. Each public job takes (spark, folder)
and returns a DataFrame; helpers with more arguments sit beside them."""
