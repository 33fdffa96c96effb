"""Month-end history of segments and balances."""
