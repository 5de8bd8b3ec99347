SELECT * FROM embeddings
