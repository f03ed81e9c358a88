"""Text classifiers and tokenizers: batch inference on DataFrames, training and persistence."""
