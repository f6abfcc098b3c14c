"""Source datasets, Data Vault models and event semantics for the social network."""
