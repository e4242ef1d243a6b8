"""The profit classifier and the regression models, fitted with MLlib."""
