"""DataFrame operators: each takes a DataFrame and returns one, adding columns or reshaping rows."""
