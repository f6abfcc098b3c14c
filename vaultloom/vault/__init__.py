"""Define, load, query and maintain Data Vault hubs, links and satellites."""
