"""Train, save, evaluate and stress-test MLlib failure classifiers."""
