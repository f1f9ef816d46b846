"""Named queries over a data folder, each a function (spark, data_dir) -> DataFrame."""
