"""Food-delivery domain definitions: table schemas, table contracts and the order lifecycle."""
