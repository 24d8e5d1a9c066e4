"""DataFrame-to-DataFrame transformations. They take no input or report paths."""
