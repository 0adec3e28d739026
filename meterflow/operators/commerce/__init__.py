"""Revenue and customer transformations: orders, rebates, subscriptions, audiences and access rules."""
