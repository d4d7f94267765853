"""Models trained on the trip archive, with functions for training, saving and scoring."""
