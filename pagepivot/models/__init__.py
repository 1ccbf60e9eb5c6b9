"""Models trained on stored history to predict region classes, snapshot sizes and removals."""
