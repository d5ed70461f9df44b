"""Selection, sampling and comparison of video channel records with nested videos and comments."""
