"""Training, evaluation and ranking for the matrix factorization recommender."""
