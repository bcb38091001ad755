"""Jobs taking (spark, tables_dir) and returning a DataFrame, with the
equivalent SQL of each job in the neighbouring *_sql modules."""
