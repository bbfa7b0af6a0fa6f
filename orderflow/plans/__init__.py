"""Jobs of (spark, data_dir): each reads the input tables of a data folder and
returns the DataFrame a query or report produces."""
